"""Load the typed source tables, then gate them with the source checks.

Each source table is written whole with its declared schema (codes stay
text, money stays decimal, repeated rows are kept), replacing earlier
contents, and registered in a catalog database. Only after all of them are
written do the checks run, on the stored tables, so the verdict is about what
was loaded and a child table loaded before its parent is never misjudged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.contracts import SOURCE_TABLES
from starmart.operators import quality
from starmart.sources.raw import read_source

LOAD_SCHEMA = "table_name string, row_count bigint"


def load_source(spark: SparkSession, src: dict[str, DataFrame], root: str, database: str = "starmart_source") -> DataFrame:
    """Write each typed source table to ``root/<table>.parquet`` and register it in ``database``.

    Returns ``(table_name, row_count)`` of the rows written, counted during
    the write.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    rows = []
    for table in SOURCE_TABLES:
        obs = Observation(f"loaded_{table}")
        src[table].observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{root}/{table}.parquet")
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
        spark.catalog.createTable(f"{database}.{table}", path=f"{root}/{table}.parquet", source="parquet")
        rows.append((table, int(obs.get["n"])))
    return spark.createDataFrame(rows, LOAD_SCHEMA)


def validate_loaded(
    spark: SparkSession, loaded: DataFrame, root: str, minimums: dict[str, int], database: str = "starmart_source"
) -> tuple[DataFrame, int]:
    """Gate the loaded tables: one ``(table_name, row_count, passed)`` row per table, and the exit code.

    ``passed`` is false when any error check on that table failed. The exit
    code is 1 if any error check failed, else 0; every failed check is logged.
    """
    tables = read_source(spark, root, SOURCE_TABLES)
    present = [t.name for t in spark.catalog.listTables(database)]
    reports = quality.source_checks(spark, tables, present, minimums)
    code = quality.exit_code(*reports)
    failed = (
        quality._union(reports)
        .where((F.col("severity") == "error") & ~F.col("passed"))
        .select("table_name")
        .distinct()
        .withColumn("failed", F.lit(True))
    )
    out = loaded.join(failed, "table_name", "left").select(
        "table_name", "row_count", F.col("failed").isNull().alias("passed")
    )
    return out, code
