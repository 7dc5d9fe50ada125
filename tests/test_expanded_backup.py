"""Backups of files whose inner streams are unpacked before compression."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
import tempfile
import zipfile
import zlib

from cairn import jobs


def _archive(level: int, *members: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED, compresslevel=level) as archive:
        for i, member in enumerate(members):
            archive.writestr(f"m{i}", member)
    return out.getvalue()


def _words(seed: int, n: int) -> bytes:
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(400)}" for _ in range(n)).encode()


def test_scanned_containers_come_back_whole(spark, sf0001, odd):
    for root in (sf0001, odd):
        got = {(r.run_id, r.path): r for r in jobs.expand_backup(spark, root).collect()}
        stored = {(r.run_id, r.path): r for r in jobs.compress_objects(spark, root).filter("route = 'container'").collect()}
        assert got.keys() == stored.keys()
        for key, r in got.items():
            assert (r.raw_size, r.plain_size, r.content_sha256) == (stored[key].raw_size, stored[key].stored_size, stored[key].raw_sha256)
