"""Write restored files to a folder tree on shared storage.

Each task writes its own files: parent folders are created, bytes go to a temporary name in the
same folder and are renamed into place (so no reader sees half a file), then the date and mode
are set and the file is read back and hashed. Paths that are empty, absolute or hold a ``..``
component are refused. A file whose path the file system does not take is reported as ``unwritable``
and the rest are written. Writing twice gives the same tree.
"""

from __future__ import annotations

import errno
import hashlib
import os
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame

from cairn.operators.payloads import spread
from cairn.session import mounted, ship_package

EXPORT_SCHEMA = "vault_id long, path string, status string, size long, content_sha256 string"

# What a path itself can cause, however often it is tried: a name that is too long or not allowed,
# or a file and a folder of one name. Other errors, such as a full disk, end the task.
PATH_ERRORS = {errno.ENAMETOOLONG, errno.EINVAL, errno.EILSEQ, errno.ENOTDIR, errno.EISDIR, errno.EEXIST}


def safe_relative(path: str) -> bool:
    if not path or path.startswith("/") or path.startswith("\\"):
        return False
    if path[1:3] in (":/", ":\\"):  # a Windows drive
        return False
    parts = path.replace("\\", "/").split("/")
    return ".." not in parts


def _temporary_beside(full: str) -> str:
    """A new name in the same folder. It leaves out the file's own name, which may be as long as names can be."""
    return os.path.join(os.path.dirname(full), f".{uuid.uuid4().hex}.part")


def _unwritable(error: OSError, tmp: str | None = None) -> str:
    """The status of a file whose path caused ``error``, without its temporary file; other errors are raised again."""
    if error.errno not in PATH_ERRORS:
        raise error
    if tmp is not None and os.path.exists(tmp):
        os.remove(tmp)  # the temporary file this task made; never shown
    return "unwritable"


def _write_one(base: str, path: str, data: bytes, mtime, mode) -> tuple[str, int | None, str | None]:
    full, tmp = os.path.join(base, path), None
    try:
        if not path.endswith("/"):
            os.makedirs(os.path.dirname(full) or base, exist_ok=True)
            tmp = _temporary_beside(full)
            with open(tmp, "wb") as fh:
                fh.write(data)
        return "written", *_finish(base, path, tmp, mtime, mode)
    except OSError as error:
        return _unwritable(error, tmp), None, None


def _export_factory(target: str):
    def run(batches):
        for batch in batches:
            cols = {name: batch.column(name).to_pylist() for name in batch.schema.names}
            status, sizes, shas = [], [], []
            for vid, path, data, mtime, mode in zip(cols["vault_id"], cols["path"], cols["content"], cols["mtime"], cols["mode"]):
                if not safe_relative(path):
                    status.append("rejected")
                    sizes.append(None)
                    shas.append(None)
                    continue
                state, n, digest = _write_one(os.path.join(target, str(vid)), path, data or b"", mtime, mode)
                status.append(state)
                sizes.append(n)
                shas.append(digest)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(cols["vault_id"], pa.int64()),
                    pa.array(cols["path"], pa.string()),
                    pa.array(status, pa.string()),
                    pa.array(sizes, pa.int64()),
                    pa.array(shas, pa.string()),
                ],
                names=["vault_id", "path", "status", "size", "content_sha256"],
            )

    return run


def export_files(files: DataFrame, target: str, report: str | None = None) -> DataFrame:
    """Write ``vault_id, path, content, mtime, mode`` rows below ``target/<vault_id>/``.

    ``target`` must be on storage every executor can write (a shared mount). The per-file
    report (``written``, ``rejected`` or ``unwritable``, size and SHA-256 read back from disk) is written once to
    ``report`` (default: beside the target) and returned from there, so reading it never
    repeats the export.
    """
    spark = files.sparkSession
    ship_package(spark)
    src = spread(files.select("vault_id", "path", "content", "mtime", "mode"), "vault_id", "path")
    out = src.mapInArrow(_export_factory(mounted(target)), EXPORT_SCHEMA)
    report = report or target.rstrip("/") + "-report"
    out.write.mode("overwrite").parquet(report)
    return spark.read.parquet(report)


def _finish(base: str, path: str, tmp: str | None, mtime, mode) -> tuple[int, str]:
    """Move a fully written temporary file into place, set its date and mode, hash it from disk."""
    full = os.path.join(base, path)
    if path.endswith("/"):
        os.makedirs(full, exist_ok=True)
        if mode is not None:
            os.chmod(full, mode & 0o7777)
        return 0, hashlib.sha256(b"").hexdigest()
    os.replace(tmp, full)
    if mode is not None:
        os.chmod(full, mode & 0o7777)
    if mtime is not None:
        secs = int(mtime.timestamp())
        os.utime(full, (secs, secs))
    h = hashlib.sha256()
    n = 0
    with open(full, "rb") as fh:
        for block in iter(lambda: fh.read(1 << 20), b""):
            h.update(block)
            n += len(block)
    return n, h.hexdigest()


def _stream_export_factory(target: str):
    def run(batches):
        out = {k: [] for k in ("vault_id", "path", "status", "size", "content_sha256")}
        state = {"key": None, "fh": None, "tmp": None, "meta": None, "bad": False, "refused": None}

        def open_file(vid, path):
            base = os.path.join(target, str(vid))
            if path.endswith("/"):
                return None, None
            full = os.path.join(base, path)
            os.makedirs(os.path.dirname(full) or base, exist_ok=True)
            tmp = _temporary_beside(full)
            return open(tmp, "wb"), tmp

        def close_file():
            vid, path = state["key"]
            if state["fh"] is not None:
                state["fh"].close()
            if state["bad"]:
                if state["tmp"] is not None:
                    os.remove(state["tmp"])  # the temporary file this task made; never shown
                status, size, sha = "not_whole", None, None
            elif state["refused"]:
                status, size, sha = state["refused"], None, None
            else:
                try:
                    status, size, sha = "written", *_finish(os.path.join(target, str(vid)), path, state["tmp"], *state["meta"])
                except OSError as error:
                    status, size, sha = _unwritable(error, state["tmp"]), None, None
            for k, v in zip(out, (vid, path, status, size, sha)):
                out[k].append(v)

        def flush():
            batch = pa.RecordBatch.from_arrays(
                [
                    pa.array(out["vault_id"], pa.int64()),
                    pa.array(out["path"], pa.string()),
                    pa.array(out["status"], pa.string()),
                    pa.array(out["size"], pa.int64()),
                    pa.array(out["content_sha256"], pa.string()),
                ],
                names=list(out),
            )
            for v in out.values():
                v.clear()
            return batch

        for batch in batches:
            cols = {n: batch.column(n).to_pylist() for n in ("vault_id", "path", "good", "mtime", "mode")}
            data = batch.column("data")
            has_piece = batch.column("seq").to_pylist()
            for i in range(batch.num_rows):
                key = (cols["vault_id"][i], cols["path"][i])
                if key != state["key"]:
                    if state["key"] is not None:
                        close_file()
                    fh, tmp, refused = None, None, None if safe_relative(key[1]) else "rejected"
                    if not refused:
                        try:
                            fh, tmp = open_file(*key)
                        except OSError as error:
                            refused = _unwritable(error)
                    state.update(key=key, fh=fh, tmp=tmp, meta=(cols["mtime"][i], cols["mode"][i]), bad=False, refused=refused)
                if has_piece[i] is None:
                    continue
                if not cols["good"][i]:
                    state["bad"] = True
                elif state["fh"] is not None and not state["bad"]:
                    state["fh"].write(data[i].as_py())
            if out["path"]:
                yield flush()
        if state["key"] is not None:
            close_file()
            yield flush()

    return run


def export_pieces(pieces: DataFrame, target: str, report: str | None = None) -> DataFrame:
    """Write files from their ordered pieces below ``target/<vault_id>/``, one piece at a time.

    ``pieces`` has ``vault_id, path, seq, good, data, mtime, mode``: one row per recipe position
    (``good`` null when the chunk is missing, false when damaged) and, for a file with no
    pieces, one row with a null ``seq``. Rows are hash-partitioned by file and sorted by ``seq``,
    so each file is written by one task, in order, without ever being held whole; a file of any
    size can be exported. A file reaches its final name only when all of its pieces were good.
    Otherwise the task removes its own temporary file and the file gets no report row. The
    report (``written``, ``rejected`` or ``unwritable``) is written once and returned from storage.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    ordered = pieces.select("vault_id", "path", "seq", "good", "data", "mtime", "mode").repartition("vault_id", "path")
    ordered = ordered.sortWithinPartitions("vault_id", "path", "seq")
    out = ordered.mapInArrow(_stream_export_factory(mounted(target)), EXPORT_SCHEMA)
    report = report or target.rstrip("/") + "-report"
    out.filter("status != 'not_whole'").write.mode("overwrite").parquet(report)
    return spark.read.parquet(report)
