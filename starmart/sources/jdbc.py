"""Source tables to and from a relational database over JDBC.

``write_jdbc`` replaces each table whole (drop, recreate, fill in bounded
batches), so a rerun leaves the same contents. ``read_jdbc`` reads the
tables the star needs in parallel ranges of their numeric key; Spark's
range partitioning makes the ranges cover the key space with no gap or
overlap, so no row is read twice or missed at a range edge. Types come from
the table contracts, so codes stay text and money stays decimal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.contracts import SOURCE_TABLES, schema_of

# The numeric key each large table is split on when read in parallel.
SPLIT_COLUMNS = {
    "orderheaders": "orderNumber",
    "orderdetails": "orderNumber",
    "customers": "customerNumber",
    "employees": "employeeNumber",
}

# Tables the star is built from; payments and product lines are not needed.
STAR_INPUTS = ("orderheaders", "orderdetails", "customers", "products", "employees", "offices")


def write_jdbc(src: dict[str, DataFrame], url: str, properties: dict[str, str], batch_size: int = 10_000) -> None:
    """Replace each source table in the database with the rows of ``src``."""
    for table in SOURCE_TABLES:
        (
            src[table]
            .write.mode("overwrite")
            .option("batchsize", batch_size)
            .option("truncate", "false")  # drop and recreate, so column types follow the contract
            .jdbc(url, table, properties=properties)
        )


def read_jdbc(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    tables: tuple[str, ...] = STAR_INPUTS,
    partitions: int = 16,
) -> dict[str, DataFrame]:
    """Read ``tables`` with their declared types, large ones split into ``partitions`` key ranges."""
    out = {}
    for table in tables:
        column = SPLIT_COLUMNS.get(table)
        if column is None:
            df = spark.read.jdbc(url, table, properties=properties)
        else:
            bounds = spark.read.jdbc(
                url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds", properties=properties
            ).first()
            if bounds["lo"] is None:
                df = spark.read.jdbc(url, table, properties=properties)
            else:
                df = spark.read.jdbc(
                    url,
                    table,
                    column=column,
                    lowerBound=int(bounds["lo"]),
                    upperBound=int(bounds["hi"]) + 1,
                    numPartitions=partitions,
                    properties=properties,
                )
        out[table] = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(table).fields])
    return out


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` of each table read."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
