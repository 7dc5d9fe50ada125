"""Running totals in a global order without funnelling a whole group through one task.

A window ``partitionBy(group).orderBy(...)`` puts every row of a group in one task, which fails
when one vault or tree holds a third of the data. Instead the rows are range-partitioned and
sorted by ``(group, order)``; each task sums its slice of every group, a small window over those
per-slice sums gives each slice its starting offset, and a window per ``(group, slice)`` adds
the local running sum. No task sees more than its range partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import fresh_dir


def running_total(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    how: str = "sum",
    inclusive: bool = True,
) -> DataFrame:
    """Adds ``out``: the ``how`` (``sum`` or ``max``) of ``value`` over earlier rows of the group.

    With ``inclusive`` the row itself counts. ``order`` must be a total order within a group.
    A sum over no rows is 0; a max over no rows is null.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    keys = [*groups, *order]
    # Range boundaries come from a sample, so dealing the rows twice could slice them differently.
    # They are dealt once, written with their slice, and read twice.
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, "running-total")
    df.repartitionByRange(*keys).withColumn("_slice", F.spark_partition_id()).write.parquet(path)
    sliced = spark.read.parquet(path)
    per_slice = sliced.groupBy(*groups, "_slice").agg(agg(value).alias("_slice_value"))
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(*groups, "_slice", agg("_slice_value").over(before).alias("_offset"))
    end = 0 if inclusive else -1
    local = Window.partitionBy(*groups, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    summed = sliced.withColumn("_local", agg(value).over(local))
    joined = summed.join(offsets, [*groups, "_slice"])
    if how == "sum":
        combined = F.coalesce("_offset", F.lit(0)) + F.coalesce("_local", F.lit(0))
    else:
        combined = F.greatest("_offset", "_local")
    return joined.withColumn(out, combined).drop("_slice", "_offset", "_local")
