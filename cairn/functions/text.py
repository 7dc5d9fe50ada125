"""Text renderings of sizes, dates and modes, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Binary size units after bytes: K = 1024, M = 1024^2, G = 1024^3, T = 1024^4.
BINARY_UNITS = ["K", "M", "G", "T"]


def binary_size_text(n: Column) -> Column:
    """``512 B`` below 1024; else two decimals, rounded half up, of the largest unit not above n.

    Integer arithmetic keeps the rounding exact: hundredths = (200 n + unit) div (2 unit).
    """
    expr = F.when(n < 1024, F.concat(n.cast("string"), F.lit(" B")))
    for power in range(len(BINARY_UNITS), 0, -1):
        unit = 1024**power
        hundredths = (n * 200 + unit).cast("decimal(38,0)") / (2 * unit)
        hundredths = F.floor(hundredths).cast("decimal(38,0)")
        whole = F.floor(hundredths / 100).cast("decimal(38,0)")
        frac = (hundredths - whole * 100).cast("int")
        text = F.concat(whole.cast("string"), F.lit("."), F.lpad(frac.cast("string"), 2, "0"), F.lit(" " + BINARY_UNITS[power - 1]))
        expr = expr.when(n >= unit, text)
    return F.when(n.isNotNull(), expr)


def binary_size_sql(col: str) -> str:
    """The same rendering in DuckDB SQL, for reference queries."""
    parts = [f"WHEN {col} < 1024 THEN CAST({col} AS VARCHAR) || ' B'"]
    for power in range(len(BINARY_UNITS), 0, -1):
        unit = 1024**power
        h = f"(({col}::HUGEINT * 200 + {unit}) // {2 * unit})"
        parts.append(
            f"WHEN {col} >= {unit} THEN CAST({h} // 100 AS VARCHAR) || '.' || lpad(CAST({h} % 100 AS VARCHAR), 2, '0') || ' {BINARY_UNITS[power - 1]}'"
        )
    return "CASE " + " ".join(parts) + " END"


def utc_text(ts: Column, fmt: str, session_zone: str) -> Column:
    """``ts`` rendered as UTC wall-clock text whatever the session time zone is."""
    shifted = ts if session_zone in ("UTC", "Etc/UTC", "Z", "+00:00") else F.to_utc_timestamp(ts, session_zone)
    return F.date_format(shifted, fmt)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
