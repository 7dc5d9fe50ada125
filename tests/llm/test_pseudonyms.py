"""Pseudonyms keep the format and stay one to one. All values here are invented for the tests."""

import re

from pyspark.sql import functions as F

from cairn.llm import pseudonyms

from .conftest import table

VALUES = {
    "email": ["that.92@mail5.example.com", "a@b.example.org", "first_last+tag@example.com"],
    "secret": ["4be64439e3e49cf46b2d7c90f3602a3d0b907ff2", "0123456789abcdef0123456789abcdef", "9C41D07AE2B85F36119C41D07AE2B85F", "Ab12Ab12Ab12Ab12Ab12Ab12Ab12Ab12"],
    "date": ["1984-02-29", "2001-12-31", "1999-01-01"],
    "address": ["193.195.198.107", "2.5.221.1", "255.255.255.255"],
    "phone": ["+1 (743) 555-3824", "+1 (099) 555-0000", "+49 30 1234 5678"],
    "card": ["4785380592391139", "4111111111111111", "4111 1111 1111 1111", "0000000000000001"],
}


def luhn(value):
    digits = [int(c) for c in reversed(value) if c.isdigit()]
    return sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(digits)) % 10


def test_each_kind_keeps_its_format(spark):
    rows = [(i, f"see {v}, or ({v})") for i, v in enumerate(v for k in VALUES.values() for v in k)]
    found = {r.row.doc_id: r for r in pseudonyms.replace_private_values(table(spark, rows), "k").collect()}
    for (i, text), (kind, value) in zip(rows, ((k, v) for k, vs in VALUES.items() for v in vs)):
        new = found[i].row.text
        match = re.fullmatch(r"see (.*), or \((.*)\)", new)
        assert match and match[1] == match[2] and value not in new, (value, new)
        assert found[i].found[kind] == 2 and sum(found[i].found) == 2
        assert re.fullmatch(pseudonyms.PATTERNS[kind].replace("*+@", "*@"), match[1]), (value, match[1])
        if kind in ("phone", "card"):
            assert re.sub(r"\d", "9", match[1]) == re.sub(r"\d", "9", value)
        if kind == "card":
            assert luhn(match[1]) == luhn(value)


def test_values_stay_linked_and_apart(spark):
    numbers = [f"{i:015d}" for i in range(3000)]
    cards = [n + str((10 - luhn(n + "0")) % 10) for n in numbers]
    days = [f"{y}-{m:02d}-15" for y in range(1900, 2100) for m in range(1, 13)]
    rows = spark.createDataFrame([(v,) for v in cards + days], "v string")
    new = [r[0] for r in rows.select(pseudonyms.pseudonym(F.col("v"), "k")).collect()]
    assert len(set(new)) == len(new) and not any(map(luhn, new[:3000]))
    other = [r[0] for r in rows.limit(50).select(pseudonyms.pseudonym(F.col("v"), "another key")).collect()]
    assert not set(other) & set(new)


def test_secrets_in_capitals_stay_linked_to_those_in_small_letters(spark):
    secret = "4be64439e3e49cf46b2d7c90f3602a3d0b907ff2"
    docs = table(spark, [(1, f'token = "{secret}"'), (2, f'TOKEN = "{secret.upper()}"')])
    small, capitals = (r.row.text for r in pseudonyms.replace_private_values(docs, "k").orderBy("row.doc_id").collect())
    assert capitals == small.upper() and secret not in small


def test_other_text_is_left_alone(spark, odd_rows):
    clean = [(60, "version 2.0. of 12 things, 1.2.3.4.5 and 2024 or 12345 at 10:30"), (61, "a" * 40), (62, "user@host"), (63, "deadbeef 999.1.1.1")]
    docs = table(spark, [*clean, *odd_rows]).withColumn("found", F.lit("a column of the same name"))
    done = pseudonyms.replace_private_values(docs, "k").collect()
    assert sorted((r.row.doc_id or -1, r.row.text or "") for r in done) == sorted((i or -1, t or "") for i, t in [*clean, *odd_rows])
    assert pseudonyms.replace_private_values(table(spark, []), "k").count() == 0
