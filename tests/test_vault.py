"""A small vault built here: snapshots, restore, chunk checks and audits against a plain model.

The vault has three committed versions and one written but never committed, a damaged chunk,
a recipe naming a chunk that was never stored, an empty file, a tombstone and a path that
comes back after its deletion.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import zlib

import pytest

from cairn.functions import codecs
from cairn.operators import vault
from cairn.sources.tables import Tables

T = [dt.datetime(2025, 3, d, 12, 0, 0, tzinfo=dt.timezone.utc) for d in (1, 2, 3, 4)]
DATA = {name: (name * 40).encode() for name in ("aa", "bb", "cc", "dd", "ee")}
H = {name: hashlib.sha1(raw).hexdigest() for name, raw in DATA.items()}
NEVER_STORED = hashlib.sha1(b"never stored").hexdigest()

COMMITS = [(1, 1, T[0], "first"), (1, 2, T[1], "second"), (1, 3, T[2], "third"), (1, 3, T[2], "third")]
# Version 4 is written (journal rows and a chunk) but has no commit row.
JOURNAL = [
    (1, 1, "a.txt", False, T[0], 160, 33188, [H["aa"], H["bb"]]),
    (1, 1, "b.txt", False, T[0], 80, 33188, [H["cc"]]),
    (1, 1, "empty", False, T[0], 0, 33188, []),
    (1, 1, "dir/", False, T[0], 0, 16877, []),
    (1, 2, "b.txt", True, None, None, None, None),
    (1, 2, "c.txt", False, T[1], 80, 33188, [H["dd"]]),
    (1, 2, "lost.txt", False, T[1], 80, 33188, [NEVER_STORED]),
    (1, 3, "b.txt", False, T[2], 80, 33188, [H["cc"]]),
    (1, 3, "a.txt", False, T[2], 160, 33188, [H["aa"], H["aa"]]),
    (1, 4, "c.txt", True, None, None, None, None),
]
CHUNKS = [
    (1, H["aa"], 80, "zlib", zlib.compress(DATA["aa"]), 1, 1, 0),
    (1, H["bb"], 80, "store", DATA["bb"], 1, 1, 80),
    (1, H["cc"], 80, "lzma", codecs.encode("lzma", DATA["cc"]), 1, 1, 160),
    (1, H["dd"], 80, "zlib", zlib.compress(DATA["dd"])[:-3], 2, 2, 0),  # damaged: cut short
    (1, H["ee"], 80, "store", DATA["ee"], 4, 3, 0),  # only the uncommitted version
]


@pytest.fixture(scope="module")
def tables(spark):
    commits = spark.createDataFrame(COMMITS, "vault_id long, version long, committed_at timestamp, comment string")
    journal = spark.createDataFrame(
        JOURNAL,
        "vault_id long, version long, path string, deleted boolean, mtime timestamp, size long, mode int, recipe array<string>",
    )
    chunks = spark.createDataFrame(
        CHUNKS,
        "vault_id long, chunk_hash string, size int, codec string, data binary, first_version long, block_id long, position long",
    )
    c = vault.commits_of(commits)
    return c, vault.journal_of(journal, c), vault.chunks_of(chunks)


def model_snapshot(until: int) -> dict:
    live = {}
    for vid, ver, path, deleted, *_rest in JOURNAL:
        if ver <= until and ver <= 3:
            if deleted:
                live.pop(path, None)
            else:
                live[path] = (ver, _rest[-1])
    return live


@pytest.mark.parametrize("until,version", [(None, 3), (1, 1), (2, 2), (-1, 2), ("2025-03-02", 2), (T[0], 1)])
def test_snapshot_as_of(tables, until, version):
    commits, journal, _ = tables
    got = {r.path: r.version for r in vault.snapshot_rows(journal, commits, until).collect()}
    assert got == {p: v for p, (v, _) in model_snapshot(version).items()}


def _good(h):
    return h in {H["aa"], H["bb"], H["cc"]}


def test_restore_version_statuses_and_bytes(tables):
    commits, journal, chunks = tables
    snap = vault.snapshot_rows(journal, commits, 2)
    rebuilt = vault.restore_report(vault.rebuild_files(snap.select("vault_id", "path", "recipe"), vault.check_chunks(chunks, keep_data=True)))
    got = {r.path: (r.status, r.size, r.content_sha256) for r in rebuilt.collect()}
    whole = DATA["aa"] + DATA["bb"]
    assert got["a.txt"] == ("ok", len(whole), hashlib.sha256(whole).hexdigest())
    assert got["empty"] == ("ok", 0, hashlib.sha256(b"").hexdigest())
    assert got["c.txt"] == ("damaged", None, None)
    assert got["lost.txt"] == ("missing_chunk", None, None)
    assert "b.txt" not in got


def test_test_vault_lists_each_bad_entry(tables):
    commits, journal, chunks = tables
    got = {(r.version, r.path): (r.total_chunks, r.good_chunks, r.missing_chunks) for r in vault.test_vault(journal, vault.check_chunks(chunks)).collect()}
    assert got == {(2, "c.txt"): (1, 0, 0), (2, "lost.txt"): (1, 0, 1)}


def test_chunk_totals(tables):
    commits, journal, chunks = tables
    (row,) = vault.chunk_totals(journal, vault.check_chunks(chunks)).collect()
    assert (row.good_chunks, row.damaged_chunks, row.unreferenced_chunks) == (4, 1, 1)


def test_audit_equals_restoring_each_version(tables):
    commits, journal, chunks = tables
    checked = vault.check_chunks(chunks)
    audit = {r.version: (r.files, r.ok_files, r.damaged_files, r.missing_files, r.ok_bytes) for r in vault.audit_all_versions(journal, commits, checked).collect()}
    for version in (1, 2, 3):
        snap = vault.snapshot_rows(journal, commits, version)
        rows = vault.restore_report(vault.rebuild_files(snap.select("vault_id", "path", "recipe"), vault.check_chunks(chunks, keep_data=True))).collect()
        want = (
            len(rows),
            sum(r.status == "ok" for r in rows),
            sum(r.status == "damaged" for r in rows),
            sum(r.status == "missing_chunk" for r in rows),
            sum(r.size or 0 for r in rows if r.status == "ok"),
        )
        assert audit[version] == want


def test_version_summary_counts(tables):
    commits, journal, chunks = tables
    got = {r.version: (r.updates, r.deletes, r.new_chunks, r.live_files) for r in vault.version_summary(journal, commits, chunks).collect()}
    assert got == {1: (4, 0, 3, 4), 2: (2, 1, 1, 5), 3: (2, 0, 0, 6)}


def test_repack_keeps_the_snapshot(tables):
    commits, journal, chunks = tables
    snap = vault.snapshot_rows(journal, commits)
    limit = vault._until_expr(commits, None)
    commit, new_journal, new_chunks, dangling = vault.repack(snap, commits, chunks, limit)
    again = vault.snapshot_rows(vault.journal_of(new_journal, vault.commits_of(commit)), vault.commits_of(commit))
    assert sorted((r.path, tuple(r.recipe)) for r in again.collect()) == sorted((r.path, tuple(r.recipe)) for r in snap.collect())
    assert {r.chunk_hash for r in dangling.collect()} == {NEVER_STORED}
    assert {r.chunk_hash: r.refs for r in new_chunks.collect()} == {H["aa"]: 2, H["cc"]: 1, H["dd"]: 1}


def test_rollback_discards_later_and_uncommitted_versions(tables, spark):
    commits_raw = spark.createDataFrame(COMMITS, "vault_id long, version long, committed_at timestamp, comment string")
    journal_raw = spark.createDataFrame(
        JOURNAL,
        "vault_id long, version long, path string, deleted boolean, mtime timestamp, size long, mode int, recipe array<string>",
    )
    chunks_raw = spark.createDataFrame(
        CHUNKS,
        "vault_id long, chunk_hash string, size int, codec string, data binary, first_version long, block_id long, position long",
    )
    c, j, k = vault.rollback(commits_raw, journal_raw, chunks_raw, 1)
    assert {r.version for r in c.collect()} == {1}
    assert {r.version for r in j.collect()} == {1}
    assert {r.chunk_hash for r in k.collect()} == {H["aa"], H["bb"], H["cc"]}


@pytest.mark.parametrize("until", [1, 2, 3])
def test_streamed_restore_equals_concatenated_restore(tables, until):
    commits, journal, chunks = tables
    snap = vault.snapshot_rows(journal, commits, until).select("vault_id", "path", "recipe")
    checked = vault.check_chunks(chunks, keep_data=True)
    streamed = sorted(map(tuple, vault.restore_digests(snap, checked).collect()))
    whole = sorted(map(tuple, vault.restore_report(vault.rebuild_files(snap, checked)).collect()))
    assert streamed == whole


def test_export_writes_only_whole_files_piece_by_piece(tables):
    import os
    import tempfile

    from cairn.plans.export import export_pieces

    commits, journal, chunks = tables
    snap = vault.snapshot_rows(journal, commits, 2)
    target = os.path.join(tempfile.mkdtemp(prefix="restore-", dir="/tmp"), "out")
    report = {r.path: r for r in export_pieces(vault.restore_pieces(snap, vault.check_chunks(chunks, keep_data=True)), target).collect()}
    whole = DATA["aa"] + DATA["bb"]
    assert set(report) == {"a.txt", "empty", "dir/"}
    assert report["a.txt"].content_sha256 == hashlib.sha256(whole).hexdigest()
    with open(os.path.join(target, "1", "a.txt"), "rb") as fh:
        assert fh.read() == whole
    assert os.path.getsize(os.path.join(target, "1", "empty")) == 0
    assert os.path.isdir(os.path.join(target, "1", "dir"))
    written = {n for _, _, names in os.walk(target) for n in names}
    assert written == {"a.txt", "empty"}  # damaged and incomplete files never appear, not even half written


def test_compare_versions_marks(tables):
    commits, journal, _ = tables
    got = {r.path: r.mark for r in vault.compare_versions(journal, commits, 1, 2).collect()}
    assert got == {"a.txt": "=", "b.txt": "-", "empty": "=", "dir/": "=", "c.txt": "+", "lost.txt": "+"}
    last = {r.path: (r.mark, r.from_version, r.to_version) for r in vault.compare_versions(journal, commits).collect()}
    assert last["b.txt"] == ("+", 2, 3) and last["a.txt"] == ("#", 2, 3) and last["c.txt"] == ("=", 2, 3)
    by_recipe = {r.path: r.mark for r in vault.compare_versions(journal, commits, 1, 3, by="recipe").collect()}
    assert by_recipe["a.txt"] == "#" and by_recipe["b.txt"] == "=" and by_recipe["empty"] == "="


def test_thinned_vault_keeps_its_versions_as_they_were(spark, sf0001):
    tables = Tables(spark, sf0001)
    commits = vault.commits_of(tables.vault_commits)
    journal = vault.journal_of(tables.vault_journal, commits)
    chunks = vault.chunks_of(tables.vault_chunks).cache()
    thinned = vault.thin(journal, commits, "quarter").cache()
    kept = vault.kept_versions(commits, "quarter").filter("version = kept_version").cache()
    left = commits.join(kept, ["vault_id", "version"], "left_semi")
    assert 0 < kept.count() < commits.count()
    columns = ["vault_id", "path", "mtime", "size", "mode", "recipe"]
    for (version,) in kept.select("version").distinct().collect():
        vaults = kept.filter(kept["version"] == version).select("vault_id")
        before, after = (
            {tuple(map(str, r)) for r in vault.snapshot_rows(j, c, version).join(vaults, "vault_id", "left_semi").select(columns).collect()}
            for j, c in ((journal, commits), (thinned, left))
        )
        assert before == after
    stored, dangling, freed = vault.thinned_chunks(thinned, chunks)
    named = {(r["vault_id"], h) for r in thinned.collect() for h in r["recipe"] or ()}
    sizes = {(r["vault_id"], r["chunk_hash"]): r["size"] for r in chunks.select("vault_id", "chunk_hash", "size").collect()}
    assert {tuple(r) for r in stored.select("vault_id", "chunk_hash").collect()} == named & sizes.keys()
    assert {tuple(r) for r in dangling.select("vault_id", "chunk_hash").collect()} == named - sizes.keys()
    assert sum(r["bytes_freed"] for r in freed.collect()) == sum(n for key, n in sizes.items() if key not in named)
