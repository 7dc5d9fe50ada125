"""Pseudonyms that keep the format of personal numbers, dates and addresses.

Every value found is replaced by another of the same format, chosen by a keyed permutation. The
same value gives the same pseudonym in every document, so records stay linked, and different
values never collide. Card numbers keep a valid check digit, internet addresses stay addresses,
and dates stay dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.feistel import bound, permute_pair, secret_hash, whole_division

#: The kinds of value, each with its pattern. Earlier kinds win where two match at one place.
PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,64}(?![A-Za-z0-9])",
    "date": r"(?<![0-9.-])(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9-])",
    "address": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])",
    "phone": r"(?<![0-9+])\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,3}(?![0-9])",
    "card": r"[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])",
}
#: No value begins inside a word or number.
ANY_VALUE = "(?<![A-Za-z0-9])(?:" + "|".join(PATTERNS.values()) + ")"

FIRST_DAY = "1900-01-01"
# Days from 1900 up to and including 2099, as a product for the permutation.
DAYS = (487, 150)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _permuted_digits(digits: Column, key: str) -> Column:
    """A number of up to 18 digits as another of the same length."""
    size = F.length(digits)
    left = F.pow(F.lit(10), F.floor(size / 2)).cast("long")
    right = F.pow(F.lit(10), size - F.floor(size / 2)).cast("long")
    halves = F.struct(digits.cast("long").alias("n"), left.alias("l"), right.alias("r"))
    moved = bound(halves, lambda x: permute_pair(x["n"], x["l"], x["r"], key, secret_hash))
    return F.lpad(moved.cast("string"), size, "0")


def luhn_sum(digits: Column) -> Column:
    """Sum of the digits, every second one from the right doubled; its own digits count then.

    A card number is valid if ten divides the sum.
    """
    one_by_one = F.reverse(F.transform(F.regexp_extract_all(digits, F.lit("[0-9]"), 0), lambda x: x.cast("int")))
    added = F.transform(one_by_one, lambda x, i: F.when(i % 2 == 0, x).when(x > 4, 2 * x - 9).otherwise(2 * x))
    return F.aggregate(added, F.lit(0), lambda total, x: total + x)


def _card(digits: Column, key: str) -> Column:
    """All digits but the last are permuted. The last keeps its distance from a valid check digit.

    So valid numbers become valid ones, and others stay invalid.
    """
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    off = luhn_sum(digits) % 10
    return bound(
        _permuted_digits(payload, key),
        lambda moved: F.concat(moved, F.pmod(off - luhn_sum(F.concat(moved, F.lit("0"))), F.lit(10)).cast("string")),
    )


def _relaid(value: Column, digits: Column, skip: Column) -> Column:
    """``value`` with its digits after the first ``skip`` replaced by ``digits``, layout kept."""
    characters = F.regexp_extract_all(value, F.lit("."), 0)
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("n"))

    def put(new: Column, state: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        put_in = F.when(is_digit & (state["n"] >= new["skip"]), F.substring(new["digits"], state["n"] - new["skip"] + 1, F.lit(1)))
        return F.struct(F.concat(state["text"], F.coalesce(put_in, c)).alias("text"), (state["n"] + is_digit.cast("int")).alias("n"))

    return bound(
        F.struct(digits.alias("digits"), skip.alias("skip")),
        lambda new: F.aggregate(characters, start, lambda state, c: put(new, state, c), lambda state: state["text"]),
    )


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda total, x: total * 256 + x)
    moved = bound(number, lambda n: permute_pair(n, F.lit(65536), F.lit(65536), key, secret_hash))
    return F.aggregate(
        F.array(F.lit(24), F.lit(16), F.lit(8), F.lit(0)),
        F.struct(moved.alias("n"), F.lit("").alias("text")),
        lambda s, shift: F.struct(
            s["n"].alias("n"),
            F.concat(s["text"], F.when(shift < 24, ".").otherwise(""), F.pmod(whole_division(s["n"], F.pow(F.lit(2), shift).cast("long")), F.lit(256)).cast("string")).alias("text"),
        ),
        lambda s: s["text"],
    )


def _date(value: Column, key: str) -> Column:
    """A real date as another one; a day that no month has, such as February 30, as if it ran on."""
    first = F.to_date(F.lit(FIRST_DAY))
    month = F.to_date(F.concat(F.substring(value, 1, 7), F.lit("-01")))
    day = F.date_diff(month, first).cast("long") + F.substring(value, 9, 2).cast("long") - 1
    return F.date_format(F.date_add(first, permute_pair(day, F.lit(DAYS[0]), F.lit(DAYS[1]), key, secret_hash).cast("int")), "yyyy-MM-dd")


def _in_blocks(value: Column, base: int, width: int, key: str) -> Column:
    """Letters and digits as a number in ``base``, ``width`` at a time."""
    blocks = F.regexp_extract_all(value, F.lit(f".{{1,{width}}}"), 0)

    def put(text: Column, block: Column) -> Column:
        size = F.length(block)
        left, right = (F.pow(F.lit(base), x).cast("long") for x in (F.floor(size / 2), size - F.floor(size / 2)))
        halves = F.struct(F.conv(block, base, 10).cast("long").alias("n"), left.alias("l"), right.alias("r"))
        moved = bound(halves, lambda x: permute_pair(x["n"], x["l"], x["r"], key, secret_hash))
        return F.concat(text, F.lpad(F.lower(F.conv(moved.cast("string"), 10, base)), size, "0"))

    return F.aggregate(blocks, F.lit(""), put)


def _secret(value: Column, key: str) -> Column:
    """A hexadecimal number as another one, in capitals if the value's letters all are."""
    capitals = value.rlike("[A-F]") & ~value.rlike("[a-f]")
    return bound(_in_blocks(value, 16, 14, key), lambda new: F.when(capitals, F.upper(new)).otherwise(new))


def _email(value: Column, key: str) -> Column:
    """Every run of letters and digits before the @ becomes another; case is not told apart."""
    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    runs, marks = F.split(F.lower(name), "[^a-z0-9]", -1), F.concat(F.regexp_extract_all(name, F.lit("[^A-Za-z0-9]"), 0), F.array(F.lit("")))
    mixed = F.zip_with(runs, marks, lambda run, mark: F.concat(_in_blocks(run, 36, 10, key), mark))
    return F.concat(F.array_join(mixed, ""), F.lit("@"), domain)


def kind_of(value: Column) -> Column:
    """Which of ``PATTERNS`` a value found by ``ANY_VALUE`` is."""
    return (
        F.when(value.contains("@"), "email")
        .when(value.startswith("+"), "phone")
        .when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), "date")
        .when(value.contains("."), "address")
        .when(F.length(value) >= 32, "secret")
        .otherwise("card")
    )


def pseudonym(value: Column, key: str) -> Column:
    """The value's replacement; ``value`` must match ``ANY_VALUE`` as a whole."""
    kind = kind_of(value)
    country = F.length(F.regexp_extract(value, r"^\+([0-9]{1,3})(?:[ .(-]|$)", 1))
    digits = _digits(value)
    national = _permuted_digits(F.substring(digits, country + 1, F.length(digits)), key)
    return (
        F.when(kind == "email", _email(value, key))
        .when(kind == "phone", _relaid(value, national, country))
        .when(kind == "date", _date(value, key))
        .when(kind == "address", _address(value, key))
        .when(kind == "secret", _secret(value, key))
        .otherwise(_relaid(value, _card(digits, key), F.lit(0)))
    )


def replace_private_values(docs: DataFrame, key: str) -> DataFrame:
    """``docs(text, ...)`` with every private value in ``text`` replaced by its pseudonym.

    The result has the column ``row`` (the input row as a struct, with the new text) and
    ``found``, how many values each kind had. Whole texts are searched. Null texts stay null, and
    texts without a private value stay as they are. Repeated rows and repeated values get equal
    pseudonyms. Keep ``key`` secret and stable: who has it can compute pseudonyms of guesses.
    """
    rows = docs.select(F.struct("*").alias("row"))
    text = F.col("row.text")
    some = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(ANY_VALUE), 0))  # most texts end here
    values = rows.withColumn("values", F.coalesce(some, F.array().cast("array<string>")))
    new = F.transform("values", lambda v: pseudonym(v, key))
    gaps = F.split(text, ANY_VALUE, -1)
    joined = F.array_join(F.zip_with(gaps, new, lambda gap, v: F.concat(gap, F.coalesce(v, F.lit("")))), "")
    kinds = F.transform("values", kind_of)
    found = F.struct(*[F.coalesce(F.size(kinds) - F.size(F.array_remove(kinds, n)), F.lit(0)).alias(n) for n in PATTERNS])
    return values.select(F.col("row").withField("text", F.when(F.size("values") > 0, joined).otherwise(text)).alias("row"), found.alias("found"))
