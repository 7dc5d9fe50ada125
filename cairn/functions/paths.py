"""Path expressions, all built from JVM-side Spark functions so they stay in whole-stage codegen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blanks trimmed from both ends of a raw path: space, tab, LF, VT, FF, CR.
PATH_BLANKS = " \t\n\x0b\x0c\r"

# Extension routing as shipped: extension (lower case, no dot) -> codec family.
SHIPPED_ROUTES = {
    "jpg": "jpeg",
    "jpeg": "jpeg",
    "mp3": "audio",
    "png": "container",
    "pdf": "container",
    "zip": "container",
    "gzip": "container",
    "bzip2": "container",
}
DEFAULT_ROUTE = "generic"

# Codec per route when files are encoded: generic and container -> lzma, jpeg and audio -> store.
ROUTE_CODECS = {"generic": "lzma", "container": "lzma", "jpeg": "store", "audio": "store"}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_path(col: Column | str) -> Column:
    """Backslashes to slashes, outer blanks trimmed, slash runs collapsed, trailing slash dropped."""
    p = F.translate(_c(col), "\\", "/")
    p = F.btrim(p, F.lit(PATH_BLANKS))
    p = F.regexp_replace(p, "/+", "/")
    return F.regexp_replace(p, r"/\z", "")


def name_of(path: Column | str) -> Column:
    """Final path component."""
    return F.regexp_extract(_c(path), "(?s)([^/]*)$", 1)


def folder_of(path: Column | str) -> Column:
    """Everything up to and including the last slash; empty at top level."""
    return F.regexp_extract(_c(path), "(?s)^(.*/)", 1)


def ext_of(path: Column | str, leading_dot_is_ext: bool = True) -> Column:
    """Lower-cased text after the last dot of the final component, empty if none.

    With ``leading_dot_is_ext=False`` a name whose only dot is its first character
    (``.bashrc``) has no extension.
    """
    name = name_of(path)
    pattern = r"(?s)\.([^.]*)$" if leading_dot_is_ext else r"(?s)^.+\.([^.]*)$"
    return F.lower(F.regexp_extract(name, pattern, 1))


def shipped_route(ext: Column | str) -> Column:
    """Route family from a lower-case extension using the shipped rules."""
    e = _c(ext)
    expr = None
    for key, route in SHIPPED_ROUTES.items():
        expr = F.when(e == key, route) if expr is None else expr.when(e == key, route)
    return expr.otherwise(DEFAULT_ROUTE)


def route_codec_of(route: Column | str) -> Column:
    r = _c(route)
    expr = None
    for key, codec in ROUTE_CODECS.items():
        expr = F.when(r == key, codec) if expr is None else expr.when(r == key, codec)
    return expr.otherwise("lzma")


def ancestors(path: Column | str) -> Column:
    """Array of proper prefixes of a path that end just before a slash (``a/b/c`` gives ``a``, ``a/b``)."""
    parts = F.split(_c(path), "/")
    n = F.size(parts)
    prefixes = F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    return F.when(n > 1, prefixes).otherwise(F.array().cast("array<string>"))


def glob_regex(pattern: str) -> str:
    """Anchored Java regex for a selection pattern.

    ``*`` matches any run of characters and ``?`` any one, both crossing slashes; every other
    character is literal. A match may also end just before a slash, so a folder covers its
    contents.
    """
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append("\\" + ch if ch.isascii() and not ch.isalnum() else ch)
    return "(?s)^" + "".join(out) + r"(/.*)?\z"


def matches_any(path: Column | str, patterns: Sequence[str]) -> Column | None:
    """True when the path matches one of the patterns; None for an empty list (no constraint)."""
    if not patterns:
        return None
    p = _c(path)
    cond = None
    for pat in patterns:
        if "*" in pat or "?" in pat:
            c = p.rlike(glob_regex(pat))
        else:
            c = (p == F.lit(pat)) | p.startswith(pat + "/")
        cond = c if cond is None else (cond | c)
    return cond


def select_condition(path: Column | str, roots: Sequence[str], only: Sequence[str], exclude: Sequence[str]) -> Column:
    """Selection rule: some root, some ``only`` pattern and no ``exclude`` pattern; empty lists impose nothing."""
    cond = F.lit(True)
    for part in (matches_any(path, roots), matches_any(path, only)):
        if part is not None:
            cond = cond & part
    ex = matches_any(path, exclude)
    if ex is not None:
        cond = cond & ~ex
    return cond
