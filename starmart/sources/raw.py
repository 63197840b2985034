"""Read the raw source tables with their declared types."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.contracts import RAW_TABLES, schema_of


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One raw table from ``{root}/{table}.parquet``, projected and cast to its contract.

    Casting is a no-op when the file already has the declared type, and the
    projection lets Parquet prune every column a job does not use.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(table).fields])


def read_source(spark: SparkSession, root: str, tables: tuple[str, ...] = RAW_TABLES) -> dict[str, DataFrame]:
    """Lazily bind every named raw table; nothing is scanned until a job uses it."""
    return {t: read_raw(spark, root, t) for t in tables}


def available_tables(spark: SparkSession, root: str) -> list[str]:
    """Names of the ``{name}.parquet`` tables or table folders directly under ``root``.

    Lists the folder through the Hadoop file system of the session, so the
    same call works for local, HDFS and object-store paths.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        names.append(name[: -len(".parquet")] if name.endswith(".parquet") else name)
    return sorted(names)


def readable_tables(spark: SparkSession, root: str, tables: tuple[str, ...]) -> list[str]:
    """Those of the named tables (any case) directly under ``root`` whose schema Spark can open."""
    def opens(path: str) -> bool:
        try:
            return bool(spark.read.parquet(path).columns)
        except (PySparkException, Py4JJavaError):
            return False

    wanted, base = {t.lower() for t in tables}, root.rstrip("/")
    found = [name for name in available_tables(spark, root) if name.lower() in wanted]
    return [name for name in found if opens(f"{base}/{name}.parquet") or opens(f"{base}/{name}")]
