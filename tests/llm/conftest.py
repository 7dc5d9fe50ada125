"""Small document tables with the rows that real corpora surprise with."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    """Documents from ``(doc_id, text)`` or ``(doc_id, text, source)``."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "site", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty and blank texts, a null id, repeated rows and one very long text."""
    words = [f"word{i % 977}" for i in range(60_000)]
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (None, "a text without an id"),
        (4, "the same row twice"),
        (4, "the same row twice"),
        (5, " ".join(words)),
        (6, "ünïcödé 漢字 🙂  two  spaces   and ▁ marks"),
        (7, "!!! ### 123"),
    ]
