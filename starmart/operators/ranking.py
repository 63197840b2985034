"""Exact distributed ranks without a single-task window.

A window ordered over a whole table runs in one task. Instead, the distinct
values are counted, range-partitioned, summed within each partition, and
offset by the totals of the partitions before them. Only one row per
partition ever meets in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_below(df: DataFrame, value: str, out: str = "below", total: str | None = None) -> DataFrame:
    """``df`` with ``out`` = the number of its rows whose ``value`` is strictly smaller.

    With ``total`` set, also adds the row count of ``df`` under that name.
    NULL values are not counted and get NULL.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    parted = counts.repartitionByRange(value).withColumn("_pid", F.spark_partition_id())
    within = Window.partitionBy("_pid").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = parted.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    # Freeze the partition ids so both uses below see the same assignment.
    local = local.checkpoint()
    totals = local.groupBy("_pid").agg(F.sum("_n").alias("_tot"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_tot").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_all"),
    )
    cols = [value, (F.col("_off") + F.col("_before")).cast("bigint").alias(out)]
    if total:
        cols.append(F.col("_all").cast("bigint").alias(total))
    ranked = local.join(F.broadcast(offsets), "_pid").select(*cols)
    return df.join(ranked, value, "left")
