"""Connected components of a graph of ids that stays in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import new_run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from every id that has an edge: ``id``, ``component``.

    ``edges`` has ``a`` and ``b``. Alternating rounds hang each id's larger
    neighbours, then its smaller ones, onto its smallest neighbour until only
    stars are left, in a number of rounds that grows with the logarithm of the
    graph. Every round is written to the shared folder.
    """
    spark = edges.sparkSession

    def with_least(pairs: DataFrame) -> DataFrame:
        """Each id's smallest neighbour, found before rows move and joined, so that an id with very many can be split over tasks."""
        return pairs.join(pairs.groupBy("a").agg(F.min("b").alias("least")), "a")

    def stored(table: DataFrame) -> DataFrame:
        folder = new_run_folder(spark, "components")
        table.write.parquet(folder)
        return spark.read.parquet(folder)

    def larger(star: DataFrame) -> DataFrame:
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = with_least(both).withColumn("least", F.least("a", "least")).filter("b > a")
        return least.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b").distinct()

    def smaller(star: DataFrame) -> DataFrame:
        least = with_least(star.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
        own = least.select("a", F.col("least").alias("b"))
        return own.unionByName(least.select(F.col("b").alias("a"), F.col("least").alias("b"))).filter("a <> b").distinct()

    def state(star: DataFrame) -> tuple:
        return tuple(star.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    star = stored(edges.select("a", "b").filter("a <> b").distinct())
    before, now = None, state(star)
    while before != now:
        star = stored(smaller(larger(star)))
        before, now = now, state(star)
    ids = star.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ids.unionByName(star.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
