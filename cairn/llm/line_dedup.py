"""Removal of lines that a site repeats on many of its pages.

A line's share is the number of a site's pages that hold it, divided by all pages of the site.
Navigation, licence and greeting lines have a large share; content does not, however common it
is elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.batches import saved
from cairn.operators.joins import broadcast_if_small

MAX_SHARE = 0.02
# On fewer pages than this a line is never boilerplate, however small its site.
MIN_PAGES = 5


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _site(host: str) -> Column:
    """The site as a join key that keeps null apart from every name."""
    return F.xxhash64(F.col(host).isNull(), F.col(host).cast("string"))


def boilerplate_lines(docs: DataFrame, host: str = "source", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``(site, line, first_doc)`` for each line whose share of its site's pages is too large.

    Pages with the same text count as one: copies of a page say nothing about its lines. Blank
    lines are not counted. ``first_doc`` is the smallest id of a page with the line.
    """
    written = F.filter(_lines(F.col("text")), lambda x: F.trim(x) != "")
    hashes = F.array_distinct(F.transform(written, _line_hash))
    pages = docs.select(_site(host).alias("site"), F.xxhash64("text").alias("page"), "doc_id", hashes.alias("lines"))
    pages = saved(pages.groupBy("site", "page").agg(F.min("doc_id").alias("doc_id"), F.any_value("lines").alias("lines")), "site-pages")
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    counts = (
        pages.select("site", "doc_id", F.explode("lines").alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc"))
        .filter(F.col("n") >= min_pages)
    )
    return counts.join(totals, "site").filter(F.col("n") > max_share * F.col("pages")).select("site", "line", "first_doc")


def drop_boilerplate(docs: DataFrame, host: str = "source", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs(doc_id, text, ...)`` with boilerplate lines removed from ``text``.

    The page with the smallest id keeps a line, so no line is lost to the corpus. The result has
    the column ``row`` (the input row as a struct, with the new text) and ``n_dropped``, the
    number of lines removed. Every row stays: a null text stays null, and a page made only of
    boilerplate becomes empty. A null host is a site of its own. Repeated rows are treated alike.
    Lines are compared without spaces at their ends; within a page, repeats of a line that stays
    stay too. All columns are kept as they are.

    The list of a site's boilerplate lines is bounded: shares add up to the lines of an average
    page, so there are at most that many divided by ``max_share``.
    """
    found = saved(boilerplate_lines(docs, host, max_share, min_pages), "boilerplate-lines")
    listed = found.groupBy("site").agg(F.map_from_entries(F.collect_list(F.struct("line", F.coalesce("first_doc", F.lit(-1))))).alias("bad"))
    rows = docs.select(F.struct("*").alias("row"), _site(host).alias("site"))
    joined = rows.join(broadcast_if_small(saved(listed, "boilerplate-by-site")), "site", "left")
    lines = _lines(F.col("row.text"))

    def stays(line: Column) -> Column:
        first = F.element_at("bad", _line_hash(line))
        return first.isNull() | first.eqNullSafe(F.col("row.doc_id"))

    kept = F.when(F.col("bad").isNull(), lines).otherwise(F.filter(lines, stays))
    parted = joined.select("row", lines.alias("lines"), kept.alias("kept"))
    return parted.select(
        F.col("row").withField("text", F.array_join("kept", "\n")).alias("row"),
        F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).cast("long").alias("n_dropped"),
    )
