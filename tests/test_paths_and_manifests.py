"""Path expressions and legacy manifests on small frames built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from cairn.functions.paths import ancestors, clean_path, ext_of, folder_of, glob_regex, name_of, select_condition
from cairn.operators import manifests

RAW = [
    "Documents\\report.TXT",
    " \tDocuments/notes/a b.pdf ",
    "D:\\Users\\x\\photo [1].JPG",
    "mixed\\path/with//double.tar.gz",
    ".bashrc",
    "_cache/item.bin",
    "名前/ファイル.TxT",
    "emoji 🙂/x.mp3",
    "k=v/plain",
    "folder/",
    "",
]


def model_clean(p: str) -> str:
    p = p.replace("\\", "/").strip(" \t\n\x0b\x0c\r")
    p = re.sub("/+", "/", p)
    return p[:-1] if p.endswith("/") else p


def model_ext(p: str) -> str:
    name = p.rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[1].lower() if "." in name else ""


def test_clean_path_and_parts(spark):
    df = spark.createDataFrame([(p,) for p in RAW], "raw string")
    base = clean_path("raw")
    got = df.select("raw", base.alias("p"), folder_of(base).alias("folder"), name_of(base).alias("name"), ext_of(base).alias("ext")).collect()
    for row in got:
        want = model_clean(row.raw)
        assert row.p == want
        assert row.folder + row.name == want
        assert "/" not in row.name
        assert row.ext == model_ext(want)


def test_ancestors(spark):
    df = spark.createDataFrame([("a/b/c",), ("top",), ("x/y",)], "path string")
    got = {r.path: r.a for r in df.select("path", ancestors("path").alias("a")).collect()}
    assert got == {"a/b/c": ["a", "a/b"], "top": [], "x/y": ["x"]}


def model_match(path: str, pattern: str) -> bool:
    if "*" in pattern or "?" in pattern:
        rx = "^" + "".join(".*" if c == "*" else "." if c == "?" else re.escape(c) for c in pattern) + "(/.*)?$"
        return re.match(rx, path, re.S) is not None
    return path == pattern or path.startswith(pattern + "/")


@pytest.mark.parametrize(
    "roots,only,exclude",
    [
        ((), ("*.txt",), ()),
        (("Documents",), (), ("*/notes",)),
        ((), ("*", ), ("_cache", "*.mp3")),
        (("名前",), ("*.TxT",), ()),
        ((), ("?.bashrc", ".bashrc"), ()),
        ((), (), ()),
    ],
)
def test_select_condition_matches_model(spark, roots, only, exclude):
    paths = [model_clean(p) for p in RAW] + ["Documents/notes/deep/x.txt", "a.txt/inner", "b[1].txt"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = sorted(r.path for r in df.filter(select_condition("path", roots, only, exclude)).collect())

    def keep(p):
        ok = (not roots or any(model_match(p, r) for r in roots)) and (not only or any(model_match(p, o) for o in only))
        return ok and not any(model_match(p, e) for e in exclude)

    assert got == sorted(p for p in paths if keep(p))


def test_glob_regex_treats_regex_characters_literally():
    assert re.match(glob_regex("a+b(1).txt").replace(r"\z", "$"), "a+b(1).txt")
    assert not re.match(glob_regex("a+b(1).txt").replace(r"\z", "$"), "aab1.txt")


# --- manifests --------------------------------------------------------------------------------

SHA_A = "a" * 64
SHA_B = "b" * 64
SHA_C = "c" * 64


def _manifest_frame(spark, rows):
    return spark.createDataFrame(rows, "manifest_id long, host string, set_name string, file_name string, written_at timestamp, body string")


def test_dirty_manifest_lines(spark):
    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up manifest text exercising every line-format quirk the parser accepts.
    body = (
        "\ufeffsha256 " + SHA_A + " docs/a file.txt\r\n"
        "sha256\t" + SHA_B + " docs/b.txt   \n"
        "\n"
        "   \r"
        "sha256 " + SHA_C + "\n"
        "sha256 " + SHA_C + " docs/a file.txt\r"
        "legacy128 0123ABCD-4567EF01-89ABCDEF-01234567 old/x.bin"
    )
    mf = _manifest_frame(spark, [(1, "h", "s", "filehashes01.txt", t, body)])
    rows = {(r.path, r.hash, r.line_no) for r in manifests.import_manifests(mf).collect()}
    assert rows == {
        ("docs/a file.txt", SHA_C, 6),
        ("docs/b.txt   ", SHA_B, 2),
        ("old/x.bin", "0123ABCD-4567EF01-89ABCDEF-01234567", 7),
    }
    bad = manifests.quarantined_lines(mf).collect()
    assert [(r.line_no, r.reason) for r in bad] == [(5, "no path")]


def _rows(spark, data):
    return spark.createDataFrame(
        data, "manifest_id long, set_name string, file_name string, written_at timestamp, line_no int, hash_func string, hash string, path string"
    )


def _catalog_set(df):
    return sorted(tuple(r) for r in df.select(*manifests.CATALOG_COLUMNS).collect())


def test_merge_is_idempotent_and_keeps_absent_paths(spark):
    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    m1 = _rows(spark, [(1, "s", "f1", t, 1, "sha256", SHA_A, "a"), (1, "s", "f1", t, 2, "sha256", SHA_B, "b")])
    m2 = _rows(spark, [(2, "s", "f2", t, 1, "sha256", SHA_C, "a")])
    once = manifests.merge_catalog(manifests.merge_catalog(manifests.empty_catalog(spark), m1), m2)
    twice = manifests.merge_catalog(once, m2)
    assert _catalog_set(once) == _catalog_set(twice)
    by_path = {r.path: r for r in once.collect()}
    assert by_path["a"].hash == SHA_C and by_path["a"].stored_manifest_id == 2 and by_path["a"].first_manifest_id == 1
    assert by_path["b"].hash == SHA_B and by_path["b"].last_manifest_id == 1


def test_rebuild_equals_sequential_merges(spark, sf0001, tmp_path):
    from cairn.sources.tables import Tables

    mf = Tables(spark, sf0001).manifest_files
    rows = manifests.import_manifests(mf)
    order = manifests.manifest_order(mf)
    merged = manifests.merge_all(rows, order, str(tmp_path / "catalog"))
    rebuilt = manifests.rebuild_catalog(rows)
    assert _catalog_set(merged) == _catalog_set(rebuilt)


def test_export_then_import_round_trips(spark, sf0001):
    from cairn.sources.tables import Tables

    mf = Tables(spark, sf0001).manifest_files
    rows = manifests.import_manifests(mf)
    lines, rejected = manifests.export_lines(rows, manifests.manifest_order(mf), "full")
    bodies = lines.groupBy("manifest_id").agg(F.concat_ws("\n", F.collect_list("line")).alias("body"))
    again = manifests.import_manifests(
        mf.drop("body").join(bodies, "manifest_id")
    ).select("manifest_id", "hash_func", "hash", "path")
    want = rows.join(rejected.select("manifest_id", "path"), ["manifest_id", "path"], "left_anti").select("manifest_id", "hash_func", "hash", "path")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, want.collect()))


def test_classify_changes_moved_file_is_new(spark):
    t1 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)
    rows = _rows(
        spark,
        [
            (1, "s", "f1", t1, 1, "sha256", SHA_A, "old/place.txt"),
            (1, "s", "f1", t1, 2, "sha256", SHA_B, "same.txt"),
            (1, "s", "f1", t1, 3, "sha256", SHA_B, "edited.txt"),
            (2, "s", "f2", t2, 1, "sha256", SHA_A, "new/place.txt"),
            (2, "s", "f2", t2, 2, "sha256", SHA_B, "same.txt"),
            (2, "s", "f2", t2, 3, "sha256", SHA_C, "edited.txt"),
        ],
    )
    got = {(r.manifest_id, r.path): r.status for r in manifests.classify_changes(rows).collect()}
    assert got[(2, "new/place.txt")] == "new"
    assert got[(2, "same.txt")] == "same"
    assert got[(2, "edited.txt")] == "changed"
    assert got[(1, "old/place.txt")] == "new"


def test_manifest_text_files_read_back_like_the_table(spark, tmp_path):
    from cairn.sources.manifest_text import read_manifests

    folder = tmp_path / "set-a"
    folder.mkdir()
    # Made-up manifest files with mixed line ends, a byte-order mark and a repeated path.
    (folder / "filehashes01.txt").write_bytes(
        ("\ufeffsha256 " + SHA_A + " a file.txt\r\nsha256 " + SHA_B + " b.txt\rsha256 " + SHA_C + " a file.txt\n\nshort line\n").encode()
    )
    (folder / "filehashes02.txt").write_bytes(("sha256\t" + SHA_B + " docs/ü.txt").encode())
    got = {(r.set_name, r.file_name, r.line_no, r.hash, r.path) for r in read_manifests(spark, str(folder)).collect()}
    assert got == {
        ("set-a", "filehashes01.txt", 2, SHA_B, "b.txt"),
        ("set-a", "filehashes01.txt", 3, SHA_C, "a file.txt"),
        ("set-a", "filehashes02.txt", 1, SHA_B, "docs/ü.txt"),
    }


def test_exported_manifest_text_reads_back(spark, sf0001, tmp_path):
    from cairn.sources.manifest_text import read_manifests
    from cairn.sources.tables import Tables

    mf = Tables(spark, sf0001).manifest_files
    rows = manifests.import_manifests(mf)
    lines, rejected = manifests.export_lines(rows, manifests.manifest_order(mf), "full")
    manifests.write_manifest_text(lines, str(tmp_path / "text"))
    back = read_manifests(spark, str(tmp_path / "text" / "*"))
    got = sorted((int(r.set_name.split("=")[1]), r.hash_func, r.hash, r.path) for r in back.collect())
    want = rows.join(rejected.select("manifest_id", "path"), ["manifest_id", "path"], "left_anti")
    assert got == sorted((r.manifest_id, r.hash_func, r.hash, r.path) for r in want.collect())


def test_manifest_text_line_numbers_across_splits(spark, tmp_path):
    from cairn.sources.manifest_text import read_manifest_lines

    folder = tmp_path / "set-big"
    folder.mkdir()
    lines = [f"sha256 {i:064x} dir/file {i}.txt" for i in range(3000)]
    (folder / "filehashes01.txt").write_text("\n".join(lines) + "\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "16k")  # split the file across many tasks
    try:
        assert spark.read.text(str(folder)).rdd.getNumPartitions() > 1
        got = {r.line_no: r.line for r in read_manifest_lines(spark, str(folder)).collect()}
    finally:
        spark.conf.set(key, before)
    assert got == {i + 1: line for i, line in enumerate(lines)}
