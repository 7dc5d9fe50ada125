"""Boilerplate lines against a plain count over sites."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from cairn.llm import line_dedup

from .conftest import table


def plain(rows, max_share, min_pages):
    pages = defaultdict(dict)
    for doc_id, text, site in rows:
        if text not in pages[site] or (doc_id is not None and (pages[site][text] is None or doc_id < pages[site][text])):
            pages[site][text] = doc_id
    holders = defaultdict(list)
    for site, texts in pages.items():
        for text, doc_id in texts.items():
            for line in {x.strip(" ") for x in (text or "").split("\n")} - {""}:
                holders[site, line].append(doc_id)
    bad = {k: min(i for i in v if i is not None) for k, v in holders.items() if len(v) >= min_pages and len(v) > max_share * len(pages[k[0]])}
    out = []
    for doc_id, text, site in rows:
        lines = None if text is None else [x for x in text.split("\n") if bad.get((site, x.strip(" ")), doc_id) == doc_id]
        out.append((doc_id, None if lines is None else "\n".join(lines)))
    return out


def test_lines_are_dropped_by_their_share_of_the_site(spark, odd_rows):
    rng = random.Random(12)
    rows = []
    for i in range(600):
        lines = [rng.choice(["menu", " menu ", "footer", "", "rare", "once"]) if rng.random() < 0.3 else f"text {rng.randint(0, 900)}" for _ in range(6)]
        rows.append((100 + i, "\n".join(lines), rng.choice(["a", "a", "a", "b", None])))
    rows += [(2000 + i, "copied page\nof two lines", "a") for i in range(200)] + [(*r, "b") for r in odd_rows]
    docs = table(spark, rows).withColumn("n_dropped", F.lit("a column of the same name"))
    done = line_dedup.drop_boilerplate(docs, max_share=0.05, min_pages=5).collect()
    def order(pairs):
        return sorted((i or -1, t is None, t or "") for i, t in pairs)
    assert order((r.row.doc_id, r.row.text) for r in done) == order(plain(rows, 0.05, 5))
    assert sum(r.n_dropped for r in done) > 100
    copies = [r for r in done if (r.row.doc_id or 0) >= 2000]
    assert len(copies) == 200 and all(r.n_dropped == 0 for r in copies)


def test_empty_table(spark):
    assert line_dedup.drop_boilerplate(table(spark, [])).count() == 0
