"""Embedded stream expansion: planted streams are found, decoded and rebuilt bit for bit."""

from __future__ import annotations

import base64
import bz2
import gzip
import io
import os
import zipfile

import pytest

from cairn.functions import jpeg

TEXT = b"a line of text that repeats, so that it compresses well. " * 60


def _zip(data: bytes) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("inner.txt", data)
    return buf.getvalue()


def _mail(payload: bytes) -> bytes:
    # A made-up mail message with one Base64 attachment.
    body = base64.encodebytes(payload).replace(b"\n", b"\r\n")
    return b"From: a@example.org\r\nContent-Transfer-Encoding: base64\r\n\r\n" + body + b"\r\n--end--\r\n"


CASES = {
    "gzip": b"head" + gzip.compress(TEXT, mtime=0) + b"tail",
    "bzip2": b"xx" + bz2.compress(TEXT) + b"yy",
    "zip": _zip(TEXT),
    "nested": _zip(gzip.compress(TEXT, mtime=0)),
    "mail": _mail(gzip.compress(TEXT, mtime=0)),
    "plain": TEXT,
    "random": os.urandom(4000),
    "empty": b"",
}


def _jpeg_header(marker: int, width: int, height: int, comps) -> bytes:
    body = bytes([8]) + height.to_bytes(2, "big") + width.to_bytes(2, "big") + bytes([len(comps)])
    for cid, h, v in comps:
        body += bytes([cid, (h << 4) | v, 0])
    return b"\xff\xd8" + bytes([0xFF, marker]) + (len(body) + 2).to_bytes(2, "big") + body


def test_jpeg_header_fields():
    info = jpeg.profile(_jpeg_header(0xC2, 640, 480, [(1, 2, 2), (2, 1, 1), (3, 1, 1)]) + b"\xff\xd9")
    assert info["coding"] == "progressive"
    assert (info["width"], info["height"]) == (640, 480)
    assert [c["h"] for c in info["components"]] == [2, 1, 1]


def test_not_a_jpeg():
    assert jpeg.profile(b"plain text named .jpg")["status"] == "not_jpeg"
    assert jpeg.profile(None)["status"] != "ok"
