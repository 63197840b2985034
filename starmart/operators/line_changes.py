"""Deliveries and returns of order lines.

A product can appear on several lines of one order, and a line can have many
changes. Both sides are therefore summed per order and product before they
meet, so neither multiplies the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import TOTAL, strip

LINE = ["order_id", "product_id"]


def moved_goods(line_changes: DataFrame) -> DataFrame:
    """Shipped and returned goods per order and product; repeated changes count once, other kinds are ignored."""
    kind = F.lower(strip("kind"))
    shipped, returned = kind == "shipped", kind == "returned"
    return (
        line_changes.where(shipped | returned)
        .dropDuplicates()
        .groupBy(F.col("orderNumber").alias("order_id"), F.col("productCode").alias("product_id"))
        .agg(
            F.count_if(shipped).alias("deliveries"),
            F.coalesce(F.sum(F.when(shipped, F.col("quantity"))), F.lit(0)).alias("shipped"),
            F.coalesce(F.sum(F.when(returned, F.col("quantity"))), F.lit(0)).alias("returned"),
            F.coalesce(F.sum(F.when(returned, F.col("credit"))), F.lit(0)).cast(TOTAL).alias("credited"),
            F.max(F.when(shipped, F.col("changed_on"))).alias("last_shipped"),
        )
    )


def unmatched_changes(fact: DataFrame, line_changes: DataFrame) -> DataFrame:
    """Distinct changes whose order and product have no line in the fact."""
    same = (F.col("orderNumber") == F.col("order_id")) & (F.col("productCode") == F.col("product_id"))
    return line_changes.dropDuplicates().join(fact.select(*LINE), same, "left_anti")


def fulfilment(fact: DataFrame, line_changes: DataFrame) -> DataFrame:
    """Per order and product with a delivery or return: what was ordered, shipped, is still open and came back."""
    ordered = fact.groupBy(*LINE).agg(F.sum("quantity_ordered").alias("ordered"))
    return ordered.join(moved_goods(line_changes), LINE).select(
        *LINE, "ordered", "deliveries", "shipped", "returned",
        (F.col("ordered") - F.col("shipped")).alias("open_quantity"), "last_shipped",
    )


def product_returns(fact: DataFrame, line_changes: DataFrame) -> DataFrame:
    """Per product sold: the share of units that came back, and sales less the money given back."""
    sold = fact.groupBy(*LINE).agg(F.sum("quantity_ordered").alias("units"), F.sum("sales_amount").alias("sales"))
    totals = sold.join(moved_goods(line_changes), LINE, "left").groupBy("product_id").agg(
        F.sum("units").alias("units_sold"),
        F.coalesce(F.sum("returned"), F.lit(0)).alias("units_returned"),
        F.sum("sales").cast(TOTAL).alias("total_sales"),
        F.coalesce(F.sum("credited"), F.lit(0)).cast(TOTAL).alias("credited"),
    )
    return totals.select(
        "product_id", "units_sold", "units_returned", (F.col("units_returned") / F.col("units_sold")).alias("return_rate"),
        "total_sales", "credited", (F.col("total_sales") - F.col("credited")).cast(TOTAL).alias("net_sales"),
    )
