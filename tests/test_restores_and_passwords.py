"""Restores from older copies, password changes, and folder trees with awkward names."""

from __future__ import annotations

import hashlib
import os
import tempfile

from cairn import jobs
from cairn.plans import backup_sets
from cairn.plans.export import safe_relative
from cairn.sources import scanner
from cairn.sources.tables import Tables


def test_any_good_copy_up_to_the_version_restores_a_file(spark):
    order = spark.createDataFrame([(1, "s", 1), (2, "s", 2), (3, "s", 3)], "manifest_id long, set_name string, ordinal int")
    rows = spark.createDataFrame(
        [(1, "s", "a", "sha256", "x"), (2, "s", "a", "sha256", "x"), (2, "s", "b", "sha256", "y"), (3, "s", "a", "sha256", "z"), (1, "s", "b", "sha256", "y")],
        "manifest_id long, set_name string, path string, hash_func string, hash string",
    )
    objects = spark.createDataFrame([(10, 1, "a"), (11, 2, "a"), (12, 1, "a"), (13, 2, "b")], "object_id long, manifest_id long, path string")
    decoded = spark.createDataFrame(
        [(10, "ok", 5, "x"), (11, "decode_error", None, None), (12, "ok", 4, "other"), (13, "ok", 6, "y")],
        "object_id long, status string, size long, content_sha256 string",
    )
    got = {(r.manifest_id, r.path): tuple(r)[2:] for r in backup_sets.restore_backup_set(rows, objects, decoded, order).collect()}
    assert got == {
        (1, "a"): ("ok", 1, 5, "x"),
        (2, "a"): ("ok", 1, 5, "x"),  # its own copy is damaged, the older one is whole
        (3, "a"): ("damaged", None, None, None),
        (1, "b"): ("missing", None, None, None),  # stored only later
        (2, "b"): ("ok", 2, 6, "y"),
    }
    carried = {(r.manifest_id, r.path, r.hash) for r in backup_sets.carried_forward(rows, order).collect()}
    assert carried == {(1, "a", "x"), (2, "a", "x"), (3, "a", "z"), (1, "b", "y"), (2, "b", "y"), (3, "b", "y")}


def test_password_changes_keep_contents_and_a_wrong_one_opens_nothing(spark, sf0001):
    # Passwords made up for the test.
    first, second, wrong = (os.path.join(tempfile.mkdtemp(prefix="rekey-", dir="/tmp"), "store") for _ in range(3))
    want = {r.object_id: hashlib.sha256(r.payload).hexdigest() for r in Tables(spark, sf0001).stored_objects.collect()}

    def digests(**kwargs):
        return {r.object_id: r.plain_sha256 for r in jobs.rekey_payloads(spark, sf0001, **kwargs).collect()}

    assert digests(new="one", target=first) == want
    assert digests(old="one", new="two", source=first, target=second) == want
    assert digests(old="two", source=second) == want
    assert set(digests(old="One", new="two", source=first, target=wrong).values()) == {None}


def test_scan_reports_undecodable_names_and_reaches_deep_folders(spark):
    root = tempfile.mkdtemp(prefix="tree-", dir="/tmp")
    os.makedirs(os.path.join(root, "a/b/c"))
    for name in (b"a/b/c/deep", b"bad\xff"):
        with open(os.path.join(os.fsencode(root), name), "wb") as fh:
            fh.write(b"1")
    rows = {r.path: r for r in scanner.scan_files(spark, root).collect()}
    assert set(rows) == {"a", "a/b", "a/b/c", "a/b/c/deep", "bad\\xff"}
    assert rows["bad\\xff"].error and rows["a/b/c/deep"].error is None


def test_scan_files_takes_a_folder_given_as_an_address(spark):
    root = tempfile.mkdtemp(prefix="tree-", dir="/tmp")
    with open(os.path.join(root, "a"), "wb") as fh:
        fh.write(b"1")
    assert [(r.path, r.error) for r in scanner.scan_files(spark, f"file://{root}").collect()] == [("a", None)]


def test_only_absolute_empty_and_climbing_paths_are_refused():
    assert all(map(safe_relative, ["a:b", "a/b", "..a"]))
    assert not any(map(safe_relative, ["", "/a", "a/../b", "C:/a", "C:\\a"]))
