"""Cast raw text columns to their declared types, counting the values that do not cast.

``conform`` keeps every row and blanks what does not cast. ``load_extract``
rejects rounding too, and sets rows with a failure aside as they came.

Text extracts (CSV, JDBC with every column as text, a dump's literals) hold
numbers and dates as strings. ``conform`` casts each column with
``try_cast``, so a bad value becomes NULL instead of failing the job, and an
``Observation`` counts those values per column while the data is written or
read, without a second pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, StringType

from starmart.contracts import schema_of
from starmart.functions.columns import SPACE
from starmart.operators.quality import REPORT_SCHEMA


def conform(raw: DataFrame, table: str) -> tuple[DataFrame, Observation]:
    """``raw`` cast to ``table``'s declared types, and an observation of failed casts per column.

    Surrounding white space is ignored for non-text types; text columns pass
    through unchanged. Read the counts with ``observation.get`` after an
    action on the returned DataFrame has run.
    """
    fields = schema_of(table).fields
    typed, failures = [], []
    for f in fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            typed.append(c.cast("string").alias(f.name))
            continue
        cast = F.trim(c.cast("string")).try_cast(f.dataType)
        typed.append(cast.alias(f.name))
        failures.append(F.count_if(c.isNotNull() & cast.isNull()).alias(f.name))
    observation = Observation(f"cast_failures_{table}")
    observed = raw.observe(observation, *(failures or [F.count(F.lit(1)).alias("rows")]))
    return observed.select(*typed), observation


def failed_casts(spark: SparkSession, counts: dict[str, dict[str, int]]) -> DataFrame:
    """A report row for each table and column, with the number of values that did not cast."""
    rows = [("failed_casts", table, column, n, "error", n == 0) for table, found in counts.items() for column, n in found.items()]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def write_conformed(raw: DataFrame, table: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write ``raw`` with its declared types under ``folder``; returns the written rows and the report of failed casts."""
    typed, observation = conform(raw, table)
    typed.write.parquet(f"{folder}/{table}")
    return raw.sparkSession.read.parquet(f"{folder}/{table}"), failed_casts(raw.sparkSession, {table: observation.get})


def exact_cast(text: Column, kind: DataType) -> Column:
    """A text as a number or date, or NULL unless the type holds exactly the value that is written.

    Surrounding white space is ignored. Numbers are plain decimals whose digits
    beyond the type's scale are zeros; dates are written yyyy-MM-dd. A text that
    is just how Spark writes its value, as most are, needs no regular expression.
    """
    plain = text.try_cast(kind)
    as_written = plain.cast("string") == text
    value = F.btrim(text, F.lit(SPACE))
    if isinstance(kind, DateType):
        matched = F.when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), value.try_cast(kind))
        return F.when(as_written & (F.length(text) == 10), plain).otherwise(matched)
    scale = kind.scale if isinstance(kind, DecimalType) else 0
    fits = value.rlike(rf"^[+-]?([0-9]+(\.[0-9]{{0,{scale}}}0*)?|\.[0-9]{{1,{max(scale, 1)}}}0*)$")
    return F.when(as_written, plain).otherwise(F.when(fits, value.try_cast(DecimalType(38, scale)).try_cast(kind)))


def load_extract(spark: SparkSession, raw: dict[str, DataFrame], folder: str) -> DataFrame:
    """Load text extracts as typed tables and report, per column that isn't text, how many values do not cast.

    Rows without a failure are written to ``folder/<table>``. The others are set
    aside in ``folder/<table>_rejected`` as they came, with the names of the
    failing columns in ``failed_columns``. Failures are counted while the typed
    rows are written, and the extract is read again only if there are any.
    """
    counts = {}
    for table, rows in raw.items():
        fields = schema_of(table).fields
        typed = {f.name: f"typed_{f.name}" for f in fields if not isinstance(f.dataType, StringType)}
        values = [exact_cast(F.col(f"`{f.name}`"), f.dataType).alias(typed[f.name]) for f in fields if f.name in typed]
        fails = {name: F.col(f"`{name}`").isNotNull() & F.col(f"`{value}`").isNull() for name, value in typed.items()}
        failed = F.array_compact(F.array(*[F.when(is_failed, F.lit(name)) for name, is_failed in fails.items()]))
        checked = rows.select("*", *values).withColumn("failed_columns", failed)
        count = Observation()
        counted = checked.observe(count, *[F.count_if(is_failed).alias(name) for name, is_failed in fails.items()])
        good = counted.where(F.size("failed_columns") == 0)
        good.select(*[F.col(f"`{typed.get(f.name, f.name)}`").alias(f.name) for f in fields]).write.parquet(f"{folder}/{table}")
        counts[table] = count.get
        rejected = checked if any(counts[table].values()) else checked.limit(0)
        rejected.where(F.size("failed_columns") > 0).drop(*typed.values()).write.parquet(f"{folder}/{table}_rejected")
    return failed_casts(spark, counts)
