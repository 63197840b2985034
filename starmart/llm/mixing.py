"""Mix the sources of a corpus to target weights, in whole blocks of words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text import n_words, other_columns
from starmart.session import new_run_folder


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """Words each source should give: by weight, never above ``cap`` times what it has.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources in
    code-point order, null last, take the ``weights`` in turn and together get
    ``share`` times all words. What a full source can't take goes to the
    others by weight. Sorted by how soon they fill up, the sources that are
    full form a prefix, so one running sum settles all of them.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("__fills_at", F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    before = F.coalesce(F.sum("__cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
        .withColumn("__all", F.sum("source_size").over(everything) * share)
        .withColumn("__cap", F.col("source_size") * cap)
        .withColumn("__fills_at", F.col("__cap") / F.col("weight"))
        .withColumn("__full", (F.col("__all") - before) / left >= F.col("__fills_at"))
        .withColumn("__open", F.col("__all") - F.sum(F.when(F.col("__full"), F.col("__cap")).otherwise(0.0)).over(everything))
        .withColumn("__open_weight", F.sum(F.when(~F.col("__full"), F.col("weight"))).over(everything))
        .withColumn("target", F.when(F.col("__full"), F.col("__cap")).otherwise(F.col("weight") * F.col("__open") / F.col("__open_weight")))
        .select("source", "source_size", "weight", "target")
    )


def shard_quotas(targets: DataFrame, block: int, n_shards: int) -> DataFrame:
    """Blocks that each source gives to each output shard: ``source``, ``shard``, ``blocks``.

    Blocks go to the sources with the highest quotients target / (2 * won + 1)
    (Sainte-Laguë). The method never takes a block back when more are dealt
    out, so a shard's quotas are the difference between the allocations up to
    it and up to the shard before. All but about two blocks per source are
    certain from the targets' proportions; only the rest are ranked.
    """
    everything = Window.partitionBy()
    seats = (
        targets.withColumn("__total", F.sum("target").over(everything))
        .withColumn("__half", F.count("*").over(everything) / 2)
        .filter("target > 0")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
        .withColumn("__house", F.floor(F.col("__total") / block * (F.col("shard") + 1) / n_shards + 0.5))
        .withColumn("__sure", F.greatest(F.lit(0), F.floor(F.col("target") * (F.col("__house") - F.col("__half")) / F.col("__total") - 0.5)))
        .withColumn("__most", F.floor(F.col("target") * (F.col("__house") + F.col("__half")) / F.col("__total") + 1.5))
    )
    one_shard = Window.partitionBy("shard")
    sure = seats.withColumn("__open", F.col("__house") - F.sum("__sure").over(one_shard))
    ranked = sure.withColumn("__seat", F.explode(F.sequence(F.col("__sure") + 1, F.col("__most") + 1))).withColumn(
        "__rank",
        F.row_number().over(
            one_shard.orderBy((F.col("target") / (2 * F.col("__seat") - 1)).desc(), F.col("source").asc_nulls_last(), "__seat")
        ),
    )
    so_far = ranked.groupBy("source", "shard").agg(
        (F.first("__sure") + F.sum(F.when(F.col("__rank") <= F.col("__open"), 1).otherwise(0))).alias("__won")
    )
    previous = F.lag("__won", 1, 0).over(Window.partitionBy("source").orderBy("shard"))
    return so_far.select("source", "shard", (F.col("__won") - previous).alias("blocks"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    cap: float = 2.0,
    block: int = 256,
    n_shards: int = 24,
    seed: int = 17,
    n_lanes: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` to every row.

    The documents of a source form one line of words in a seeded order. Its
    quota of ``block``-word blocks is taken from that line, starting at a
    seeded block and going round; a quota above the line's length repeats it.
    ``taken`` counts the words of a document inside the taken blocks, repeats
    included. The line is summed in ``n_lanes`` lanes a source, so that a
    source holding a third of all rows is shared out over that many groups.

    A null text has no words and is never taken. Null is a source like any
    other and comes last. Repeated rows each have their own place in the line.
    An empty table gives an empty result. Existing columns named like the new
    ones are replaced.
    """
    new = ["size", "source_size", "target", "taken"]
    rows = docs.withColumns({
        "size": n_words(F.col(text_col)),
        "__source": F.col(source_col),
        "__order": F.xxhash64(F.lit(seed), F.col(id_col)),
    }).withColumn("__lane", F.pmod(F.col("__order"), F.lit(n_lanes)).cast("int"))

    folder = new_run_folder(docs.sparkSession, "source-lanes")
    rows.groupBy("__source", "__lane").agg(F.sum("size").alias("lane_size")).write.parquet(folder)
    lanes = docs.sparkSession.read.parquet(folder)

    sizes = lanes.groupBy(F.col("__source").alias("source")).agg(F.sum("lane_size").alias("source_size"))
    targets = source_targets(sizes, weights, share, cap)
    quotas = shard_quotas(targets, block, n_shards).groupBy("source").agg(F.sum("blocks").alias("blocks"))
    plan = targets.alias("t").join(quotas.alias("q"), F.col("t.source").eqNullSafe(F.col("q.source")), "left").select(
        F.col("t.source").alias("source"), "source_size", "target",
        F.least(F.coalesce("blocks", F.lit(0)) * block, F.floor(F.col("source_size") * cap)).alias("__quota"),
    )
    earlier = Window.partitionBy("__source").orderBy("__lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = lanes.withColumn("__lane_start", F.coalesce(F.sum("lane_size").over(earlier), F.lit(0)))
    lanes = lanes.join(plan, F.col("__source").eqNullSafe(F.col("source"))).select(
        F.col("__source").alias("__s"), F.col("__lane").alias("__l"), "__lane_start", "source_size", "target", "__quota"
    )

    line = Window.partitionBy("__source", "__lane").orderBy("__order", id_col, "size").rowsBetween(Window.unboundedPreceding, 0)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("__quota") / F.col("source_size"))).otherwise(0)
    start, end = F.col("__end") - F.col("size"), F.col("__end")
    stop = F.col("__from") + F.col("__rest")
    once = F.greatest(F.lit(0), F.least(end, stop) - F.greatest(start, F.col("__from")))
    wrapped = F.greatest(F.lit(0), F.least(end, stop - F.col("source_size")) - start)
    return (
        rows.drop(*new[1:])
        .withColumn("__run", F.sum("size").over(line))
        .join(lanes, F.col("__source").eqNullSafe(F.col("__s")) & (F.col("__lane") == F.col("__l")))
        .withColumn("__end", F.col("__lane_start") + F.col("__run"))
        .withColumn("__whole", whole)
        .withColumn("__rest", F.col("__quota") - F.col("__whole") * F.col("source_size"))
        .withColumn("__from", F.coalesce(F.floor(F.pmod(F.xxhash64(F.lit(seed), F.col("__source")), F.col("source_size")) / block) * block, F.lit(0)))
        .withColumn("taken", (F.col("__whole") * F.col("size") + once + wrapped).cast("long"))
        .select(*other_columns(docs, new), *new)
    )


def repeat_taken(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mixed corpus itself: each document as many times as it was taken, to the nearest whole copy."""
    copies = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + 0.5)).otherwise(0).cast("int")
    return mixed.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), copies))).select(*columns)
