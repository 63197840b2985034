"""Dated versions of customers, kept from one extract to the next, and sales credited to the version of their day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.columns import clean_country, country_group, to_total, zero_total
from starmart.operators.orders import key_date
from starmart.operators.star import unique_customers
from starmart.sources import table_set

VERSIONS, SPELLINGS, EXTRACTS = "customer_versions", "country_spellings", "extracts"
TRACKED = ["country_group", "sales_rep"]


def load_extract(spark: SparkSession, root: str, customers: DataFrame, as_of: dt.date) -> int:
    """Add a version for every customer that is new or has another country or sales rep than before; returns their number.

    Extracts are loaded in the order of their dates. One that is loaded already
    adds nothing, and an older one that was left out raises ``ValueError``.
    Customers missing from an extract keep their last version. Versions and the
    list of loaded extracts change in one step.
    """
    rows = unique_customers(customers).select(
        F.col("customerNumber").cast("bigint").alias("customer_id"), F.lit(as_of).alias("valid_from"), country_group("country").alias("country_group"),
        F.col("salesRepEmployeeNumber").cast("bigint").alias("sales_rep"), clean_country("country").alias("country"),
    )
    versions, spellings = rows.drop("country"), rows.select("country_group", "country").distinct()
    if EXTRACTS in table_set.table_names(spark, root):
        loaded = {r[0] for r in table_set.read_table(spark, root, EXTRACTS).collect()}
        if as_of in loaded:
            return 0
        if as_of < max(loaded):
            raise ValueError(f"the extract of {as_of} is older than that of {max(loaded)}, which is loaded")
        last = table_set.read_table(spark, root, VERSIONS).groupBy("customer_id").agg(F.max_by(F.struct(*TRACKED), "valid_from").alias("last"))
        same = F.col("last").isNotNull()
        for column in TRACKED:
            same &= F.col(column).eqNullSafe(F.col(f"last.{column}"))
        versions = versions.join(last, "customer_id", "left").where(~same).drop("last")
        spellings = spellings.join(table_set.read_table(spark, root, SPELLINGS), ["country_group", "country"], "left_anti")
    extract = spark.createDataFrame([(as_of,)], "as_of date")
    return table_set.change(spark, root, add={VERSIONS: versions, SPELLINGS: spellings, EXTRACTS: extract})[VERSIONS]


def customer_versions(spark: SparkSession, root: str) -> DataFrame:
    """All versions with the day on which the next one replaced them, NULL for the last."""
    shown = table_set.read_table(spark, root, SPELLINGS).groupBy("country_group").agg(F.min("country").alias("country"))
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    versions = table_set.read_table(spark, root, VERSIONS).withColumn("valid_to", following)
    return versions.join(shown, "country_group").select("customer_id", "valid_from", "valid_to", "country", "sales_rep")


def sales_by_version(versions: DataFrame, fact: DataFrame) -> DataFrame:
    """Order lines and sales of every version; orders older than a customer's first version belong to that one.

    Sales are summed per customer and day before they meet the versions.
    """
    first = F.min("valid_from").over(Window.partitionBy("customer_id"))
    start = F.when(F.col("valid_from") > first, F.col("valid_from"))
    days = fact.groupBy(F.col("customer_id").alias("buyer"), key_date().alias("day")).agg(F.count(F.lit(1)).alias("n"), F.sum("sales_amount").alias("sales"))
    valid = (F.col("buyer") == F.col("customer_id")) & (F.col("start").isNull() | (F.col("day") >= F.col("start")))
    valid &= F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to"))
    return versions.withColumn("start", start).join(days, valid, "left").groupBy(*versions.columns).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("order_lines"), F.coalesce(to_total(F.sum("sales")), zero_total()).alias("total_sales")
    )
