"""Star tables on storage: Parquet folders, load metrics and the catalog.

Each star table lives in its own Parquet folder, ``{root}/{table}``. The fact
can optionally be split into ``order_year=YYYY`` subfolders so that one year
can be rewritten without touching the others; readers project the contract
columns, so the extra partition column never leaks into results.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.contracts import STAR_TABLES, schema_of
from starmart.functions.columns import TOTAL

YEAR_COLUMN = "order_year"


def with_order_year(fact: DataFrame) -> DataFrame:
    """The fact with its order year, taken from the yyyyMMdd date key."""
    return fact.withColumn(YEAR_COLUMN, (F.col("order_date_key") / 10000).cast("int"))


def spread_years(fact: DataFrame) -> DataFrame:
    """A fact with its order year, laid out for a year-split write.

    Rows are dealt by year and date, so several tasks write a year; adaptive
    execution joins small shares and splits large ones. Sorting by date keeps
    the Parquet minimum and maximum of each file tight for date filters.
    """
    return fact.hint("rebalance", YEAR_COLUMN, "order_date_key").sortWithinPartitions(YEAR_COLUMN, "order_date_key")


def _writer(df: DataFrame, table: str, partition_by_year: bool):
    if table == "fact_orders" and partition_by_year:
        return spread_years(with_order_year(df)).write.mode("overwrite").partitionBy(YEAR_COLUMN)
    return df.write.mode("overwrite")


def write_table(df: DataFrame, root: str, table: str, partition_by_year: bool = False) -> None:
    """Write one star table to ``{root}/{table}``, replacing what an earlier write left there."""
    _writer(df, table, partition_by_year).parquet(f"{root}/{table}")


def write_star(star: dict[str, DataFrame], root: str, partition_by_year: bool = False) -> None:
    """Write each star table to its own folder under ``root``."""
    for table in STAR_TABLES:
        write_table(star[table], root, table, partition_by_year)


def write_observed(star: dict[str, DataFrame], root: str, partition_by_year: bool = False) -> DataFrame:
    """Write the star and return rows written per table, plus the fact's total sales.

    The figures are collected by ``Observation`` metrics while each write
    runs, so nothing is scanned a second time.
    """
    spark = star["fact_orders"].sparkSession
    rows = []
    for table in STAR_TABLES:
        obs = Observation(f"written_{table}")
        metrics = [F.count(F.lit(1)).alias("row_count")]
        if table == "fact_orders":
            metrics.append(F.sum("sales_amount").cast(TOTAL).alias("total_sales"))
        observed = star[table].observe(obs, *metrics)
        write_table(observed, root, table, partition_by_year)
        got = obs.get
        rows.append((table, int(got["row_count"]), got.get("total_sales")))
    return spark.createDataFrame(rows, f"table_name string, row_count bigint, total_sales {TOTAL}")


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str, source: str = "parquet") -> DataFrame:
    """What was written at ``path``, or an empty table if nothing was yet; any other error is raised."""
    try:
        return spark.read.schema(schema).format(source).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One star table read back with exactly its contract columns, in contract order."""
    df = spark.read.parquet(f"{root}/{table}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(table).fields])


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in STAR_TABLES}


def compare_layouts(spark: SparkSession, flat: str, by_year: str) -> DataFrame:
    """Per order year of a year-split star: rows, sales, and whether they are those of the flat star.

    Rows are compared by all columns and by how often they occur; so are
    column names and types. Raises ``ValueError`` if a dimension differs.
    """
    for table in STAR_TABLES[1:]:
        a, b = (spark.read.parquet(f"{root}/{table}") for root in (flat, by_year))
        if a.dtypes != b.dtypes or not _copies(a, b).where("in_first != in_second").isEmpty():
            raise ValueError(f"{table} differs between {flat} and {by_year}")
    split, whole = (spark.read.parquet(f"{root}/fact_orders") for root in (by_year, flat))
    same_columns = split.drop(YEAR_COLUMN).dtypes == whole.dtypes
    rows = _copies(split.select(*whole.columns, YEAR_COLUMN), with_order_year(whole))
    return (
        rows.groupBy(YEAR_COLUMN)
        .agg(
            F.sum("in_first").alias("row_count"),
            F.sum(F.col("sales_amount") * F.col("in_first").cast("decimal(12,0)")).cast(TOTAL).alias("total_sales"),
            (F.every(F.col("in_first") == F.col("in_second")) & F.lit(same_columns)).alias("same_as_flat"),
        )
        .where("row_count > 0")
    )


def _copies(first: DataFrame, second: DataFrame) -> DataFrame:
    """Every distinct row of two equally built tables with the number of its copies in each."""
    marked = first.withColumns({"__a": F.lit(1), "__b": F.lit(0)}).unionByName(second.withColumns({"__a": F.lit(0), "__b": F.lit(1)}))
    return marked.groupBy(*first.columns).agg(F.sum("__a").alias("in_first"), F.sum("__b").alias("in_second"))


def register_star(spark: SparkSession, root: str, database: str) -> dict[str, DataFrame]:
    """Make the five folders tables of ``database`` and return them scanned by name.

    Registering again replaces only the catalog entries, never the data. A
    year-split fact gets its partitions discovered, or it would read empty.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for table in STAR_TABLES:
        name = f"`{database}`.`{table}`"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(f"{database}.{table}", path=f"{root}/{table}", source="parquet")
        if spark.table(name).columns.count(YEAR_COLUMN):
            spark.catalog.recoverPartitions(f"{database}.{table}")
    return {t: spark.table(f"`{database}`.`{t}`") for t in STAR_TABLES}


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` of each table, scanned in one union."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_written(spark: SparkSession, root: str) -> DataFrame:
    """Each written star table as read back: rows and its column names in contract order."""
    tables = read_star(spark, root)
    counts = row_counts(tables)
    columns = spark.createDataFrame(
        [(t, ",".join(df.columns)) for t, df in tables.items()], "table_name string, columns string"
    )
    return counts.join(columns, "table_name").select("table_name", "row_count", "columns")
