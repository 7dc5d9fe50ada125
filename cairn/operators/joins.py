"""Join helpers that keep broadcasts to tables whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is broadcast to every executor.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The count stops early: at most ``max_rows + 1`` rows are read. A larger table is joined
    with an ordinary shuffle join, and AQE may still broadcast it if it proves small at run time.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
