"""Cut a corpus into shards of nearly equal size that never separate equal texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text import other_columns


def _reach(ends: np.ndarray, start: int, capacity: int) -> int:
    """The end of the longest run of groups from ``start`` that fits into ``capacity``."""
    before = ends[start - 1] if start else 0
    return int(np.searchsorted(ends, before + capacity, side="right"))


def _shards_needed(ends: np.ndarray, start: int, capacity: int, limit: int) -> int:
    """Shards that greedy filling needs from ``start`` on; stops counting above ``limit``."""
    used = 0
    while start < len(ends) and used <= limit:
        start = _reach(ends, start, capacity)
        used += 1
    return used


def smallest_capacity(sizes: np.ndarray, n_shards: int) -> int:
    """The least shard capacity with which the ordered groups fit into ``n_shards`` contiguous runs."""
    ends = np.cumsum(sizes, dtype=np.int64)
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // n_shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _shards_needed(ends, 0, middle, n_shards) <= n_shards:
            high = middle
        else:
            low = middle + 1
    return low


def contiguous_cuts(sizes: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard of each ordered group: contiguous runs, none above the least possible capacity.

    Within that capacity each run ends near an even share of what is left, so
    that one oversized group does not leave later shards empty.
    """
    shard_of = np.zeros(len(sizes), dtype=np.int32)
    if not len(sizes):
        return shard_of
    ends, capacity, start = np.cumsum(sizes, dtype=np.int64), smallest_capacity(sizes, n_shards), 0
    for shard in range(n_shards):
        left = n_shards - shard
        before = int(ends[start - 1]) if start else 0
        even = before + (int(ends[-1]) - before) / left
        end = int(np.searchsorted(ends, even, side="left"))
        if end < len(ends) and end > start and even - ends[end - 1] < ends[end] - even:
            end -= 1
        end = min(end + 1, _reach(ends, start, capacity))
        if _shards_needed(ends, end, capacity, left) > left - 1:
            end = _reach(ends, start, capacity)
        shard_of[start:end] = shard
        start = end
        if start >= len(ends):
            break
    return shard_of


def assign_shards(
    docs: DataFrame,
    n_shards: int = 24,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_groups: int = 1 << 16,
    n_lanes: int = 512,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every row.

    A row's size is its text's UTF-8 bytes plus 8. Rows fall into ``n_groups``
    atomic groups by a hash of the text, so equal texts always share one, and
    only the groups' sizes (a table bounded by ``n_groups``) reach the driver.
    There the groups, largest first, are cut into contiguous runs: a binary
    search finds the smallest capacity that greedy filling can meet. Slots
    number the rows of a shard from 0 without gaps; they are counted in
    ``n_lanes`` lanes a shard, so that no task holds a whole shard.

    A null text counts as an empty one. Repeated rows stay and get slots of
    their own. An empty table gives an empty result. Existing columns named
    like the new ones are replaced.
    """
    new = ["size", "shard", "slot"]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.withColumns({
        "size": F.octet_length(text).cast("long") + 8,
        "__group": F.pmod(F.xxhash64(text), F.lit(n_groups)).cast("int"),
        "__lane": F.pmod(F.xxhash64(F.col(id_col)), F.lit(n_lanes)).cast("int"),
        "__tie": F.crc32(text),
    }).drop("shard", "slot")

    groups = rows.groupBy("__group").agg(F.sum("size").alias("size")).toPandas()
    groups = groups.sort_values(["size", "__group"], ascending=[False, True])
    cut = pd.DataFrame({
        "__group": groups["__group"].to_numpy(np.int32),
        "shard": contiguous_cuts(groups["size"].to_numpy(np.int64), n_shards),
    })
    shards = docs.sparkSession.createDataFrame(cut, "__group int, shard int")
    placed = rows.join(F.broadcast(shards), "__group")

    lanes = placed.groupBy("shard", "__lane").agg(F.count("*").alias("__n"))
    earlier = Window.partitionBy("shard").orderBy("__lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = lanes.select("shard", "__lane", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__first"))
    in_lane = Window.partitionBy("shard", "__lane").orderBy(id_col, "__tie")
    return (
        placed.withColumn("__row", F.row_number().over(in_lane))
        .join(F.broadcast(lanes), ["shard", "__lane"])
        .withColumn("slot", F.col("__first") + F.col("__row") - 1)
        .select(*other_columns(docs, new), *new)
    )
