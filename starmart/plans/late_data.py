"""Loads that bring stored tables up to date when more data arrives: an archived branch, and missing parents."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import clean_country, country_group, to_total, zero_total
from starmart.operators import star
from starmart.operators.customers import payment_check_dedup
from starmart.plans.etl import QUARANTINE, rows_not_in
from starmart.sources import table_set
from starmart.sources.dump import read_dump

LOADED = "loaded"


# --- an archived branch --------------------------------------------------------


def store_live_tables(spark: SparkSession, root: str, customers: DataFrame, payments: DataFrame) -> None:
    """Make customers and payments the live tables under ``root``, where archives can be added to them."""
    table_set.change(spark, root, replace={"customers": customers.withColumn("origin", F.lit("live")), "payments": payments})


def load_branch(spark: SparkSession, root: str, dump_lines: DataFrame) -> dict[str, int]:
    """Add the customers and payments of an archived branch's dump to the live tables, both or neither.

    A customer whose number is live already is not added, nor is a payment that
    is there with the same values, so loading a dump again adds nothing. Raises
    ``DumpFormatError`` if the dump does not parse. Returns the rows added.
    """
    live = {name: table_set.read_table(spark, root, name) for name in ("customers", "payments")}
    archived = read_dump(dump_lines, "customers").join(live["customers"].select("customerNumber"), "customerNumber", "left_anti")
    customers = archived.withColumn("origin", F.lit("archive")).select(*live["customers"].columns)
    payments = rows_not_in(read_dump(dump_lines, "payments"), live["payments"], live["payments"].columns)
    return table_set.change(spark, root, add={"customers": customers, "payments": payments})


def customer_payments(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Where each customer came from, its cleaned country, and what it has paid in all."""
    known = star.unique_customers(customers).select(
        F.col("customerNumber").alias("customer_id"), "origin", country_group("country").alias("spelling"), clean_country("country").alias("shown")
    )
    countries = known.groupBy("spelling").agg(F.min("shown").alias("country"))
    paid = payment_check_dedup(payments).groupBy(F.col("customerNumber").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("payment_count"), to_total(F.sum("amount")).alias("paid"), F.max("paymentDate").alias("last_payment_date")
    )
    return known.join(countries, "spelling").join(paid, "customer_id", "left").select(
        "customer_id", "origin", "country", F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"),
        F.coalesce("paid", zero_total()).alias("paid"), "last_payment_date",
    )


# --- order lines whose order or product came later ------------------------------


def store_fact(spark: SparkSession, root: str, src: dict[str, DataFrame]) -> None:
    """Build the fact and the quarantine of rejected order lines under ``root``, where they can change together."""
    classified = star.classify_lines(src["orderdetails"], src["orderheaders"], src["customers"], src["products"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        table_set.change(spark, root, replace={
            "fact_orders": star.fact_from_classified(classified), QUARANTINE: star.quarantine_from_classified(classified),
        })
    finally:
        classified.unpersist()


def replay_quarantine(spark: SparkSession, root: str, src: dict[str, DataFrame]) -> DataFrame:
    """Check quarantined order lines again and move those that are valid now into the fact.

    Both tables change in one step: a stopped run leaves the lines where they
    were, and no line is ever in both or neither. Lines that stay get the reason
    that applies now. Only the quarantine and the orders it names are read
    again, and rows of the fact are not written again. A replay that finds
    nothing new changes nothing.

    Returns the number of lines by ``reason_before`` and ``reason_after``, which
    is ``loaded`` for lines that moved.
    """
    held = table_set.read_table(spark, root, QUARANTINE)
    orders = src["orderheaders"].join(held.select("orderNumber").distinct(), "orderNumber", "left_semi")
    now = star.classify_lines(held, orders, src["customers"], src["products"])
    same = [F.col(f"held.{c}").eqNullSafe(F.col(f"now.{c}")) for c in star.LINE_COLUMNS]
    before = held.select(*star.LINE_COLUMNS, F.col("reason").alias("reason_before"))
    checked = before.alias("held").join(now.alias("now"), same).select("now.*", "reason_before").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        moves = checked.groupBy("reason_before", F.coalesce("reason", F.lit(LOADED)).alias("reason_after")).agg(F.count(F.lit(1)).alias("lines")).collect()
        if any(m["reason_before"] != m["reason_after"] for m in moves):
            table_set.change(
                spark, root, add={"fact_orders": star.fact_from_classified(checked)}, replace={QUARANTINE: star.quarantine_from_classified(checked)}
            )
    finally:
        checked.unpersist()
    return spark.createDataFrame(moves, "reason_before string, reason_after string, lines bigint")
