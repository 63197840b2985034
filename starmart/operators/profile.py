"""Column profiles of the source tables: nulls, exact distinct values, smallest and largest value.

Per table, one aggregation computes the row count and every column's NULL
count, minimum and maximum in the column's own type (numbers by value, dates
by time, text by code point). Distinct counts are exact: the table is
unpivoted to ``(column, value)`` pairs, which are de-duplicated with a
map-side combine and counted per column, so no column's values ever gather
in one task and no per-column ``COUNT(DISTINCT)`` expands the input. Long texts
are compared by their SHA-256 digest, so descriptions are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField

PROFILE_SCHEMA = (
    "table_name string, column_name string, row_count bigint, null_count bigint, "
    "distinct_count bigint, min_value string, max_value string"
)


def _as_text(c: F.Column) -> F.Column:
    """A value written as text: integers plainly, decimals with their scale, dates yyyy-MM-dd, text unchanged."""
    return c.cast("string")


def _identity(field: StructField) -> F.Column:
    """A short text that differs whenever two values of a column differ.

    Digests have 64 characters and texts kept as they are have fewer, so the
    two never meet.
    """
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, BinaryType):
        return F.sha2(value, 256)
    if isinstance(field.dataType, StringType):
        return F.when(F.length(value) < 64, value).otherwise(F.sha2(value, 256))
    return _as_text(value)


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """One profile row per column of ``df``."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, BinaryType):
            aggs += [F.lit(None).cast("string").alias(f"lo{i}"), F.lit(None).cast("string").alias(f"hi{i}")]
        else:
            aggs += [_as_text(F.min(c)).alias(f"lo{i}"), _as_text(F.max(c)).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    per_column = wide.select(
        F.col("__rows").alias("row_count"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.col(f"n{i}").alias("null_count"),
                        F.col(f"lo{i}").alias("min_value"),
                        F.col(f"hi{i}").alias("max_value"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        ).alias("p"),
    ).select("row_count", "p.*")
    pairs = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f.name).alias("column_name"), _identity(f).alias("v"))
                    for f in fields
                ]
            )
        ).alias("p")
    ).select("p.column_name", "p.v").where(F.col("v").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    return per_column.join(distinct, "column_name", "left").select(
        F.lit(table).alias("table_name"),
        "column_name",
        "row_count",
        "null_count",
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        "min_value",
        "max_value",
    )


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile rows for every column of every given table."""
    parts = [profile_table(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
