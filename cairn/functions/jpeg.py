"""JPEG header facts from the marker stream (a per-file helper; no pixel decoding)."""

from __future__ import annotations

# Start-of-frame markers: C0..CF except C4 (Huffman tables), C8 (reserved) and CC (arithmetic
# conditioning).
SOF_MARKERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
LOSSLESS = frozenset({0xC3, 0xC7, 0xCB, 0xCF})
DIFFERENTIAL = frozenset({0xC5, 0xC6, 0xC7, 0xCD, 0xCE, 0xCF})
ARITHMETIC = frozenset({0xC9, 0xCA, 0xCB, 0xCD, 0xCE, 0xCF})
CODING_NAMES = {0xC0: "baseline", 0xC1: "extended", 0xC2: "progressive"}
SOS, EOI = 0xDA, 0xD9
STANDALONE = frozenset({0x01, *range(0xD0, 0xD8)})


def _skip_scan(data: bytes, pos: int) -> int | None:
    """Position of the first marker after entropy-coded data (FF 00 and restart markers are data)."""
    n = len(data)
    while True:
        pos = data.find(b"\xff", pos)
        if pos < 0 or pos + 1 >= n:
            return None
        nxt = data[pos + 1]
        if nxt == 0x00 or 0xD0 <= nxt <= 0xD7 or nxt == 0xFF:
            pos += 1 if nxt == 0xFF else 2
            continue
        return pos


def profile(data: bytes | None) -> dict:
    """status, coding, width, height, components and trailing bytes of one file."""
    out = {"status": "not_jpeg", "coding": None, "width": None, "height": None, "components": None, "trailing": None}
    if not data or len(data) < 3 or data[:3] != b"\xff\xd8\xff":
        return out
    n = len(data)
    pos = 2
    frame = None
    truncated = False
    saw_scan = False
    while True:
        if pos >= n or data[pos] != 0xFF:
            truncated = True
            break
        while pos < n and data[pos] == 0xFF:
            pos += 1
        if pos >= n:
            truncated = True
            break
        marker = data[pos]
        pos += 1
        if marker == EOI:
            if not saw_scan:
                truncated = True
            else:
                out["trailing"] = n - pos
            break
        if marker in STANDALONE:
            continue
        if pos + 2 > n:
            truncated = True
            break
        length = (data[pos] << 8) | data[pos + 1]
        if length < 2 or pos + length > n:
            truncated = True
            break
        body = data[pos + 2 : pos + length]
        if marker in SOF_MARKERS and frame is None:
            if len(body) < 6:
                truncated = True
                break
            count = body[5]
            if len(body) < 6 + 3 * count:
                truncated = True
                break
            comps = [{"id": body[6 + 3 * i], "h": body[7 + 3 * i] >> 4, "v": body[7 + 3 * i] & 15} for i in range(count)]
            frame = (marker, body[0], (body[1] << 8) | body[2], (body[3] << 8) | body[4], comps)
        pos += length
        if marker == SOS:
            if frame is None:
                truncated = True
                break
            saw_scan = True
            nxt = _skip_scan(data, pos)
            if nxt is None:
                truncated = True
                break
            pos = nxt
    if frame is not None:
        marker, precision, height, width, comps = frame
        out.update(
            coding=CODING_NAMES.get(marker, f"{marker:02X}"),
            width=width,
            height=height,
            components=comps,
        )
    if truncated or frame is None:
        out["status"] = "truncated"
        out["trailing"] = None
        return out
    marker, precision, _, _, comps = frame
    if precision != 8 or len(comps) > 4 or marker in LOSSLESS or marker in DIFFERENTIAL or marker in ARITHMETIC:
        out["status"] = "unsupported"
    else:
        out["status"] = "ok"
    return out
