"""Which open order lines the stock on hand can fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.line_changes import LINE, moved_goods
from starmart.operators.orders import key_date

OPEN_STATUS = "In Process"


def open_demand(fact: DataFrame, merged: DataFrame, line_changes: DataFrame) -> DataFrame:
    """Units still to be shipped per product of every order in process; lines with nothing left to ship are dropped."""
    in_process = merged.where(F.col("status") == OPEN_STATUS).select(F.col("orderNumber").alias("order_id"))
    ordered = fact.join(in_process, "order_id", "left_semi").groupBy(*LINE, key_date().alias("order_date")).agg(
        F.sum("quantity_ordered").alias("ordered")
    )
    shipped = moved_goods(line_changes).select(*LINE, "shipped")
    wanted = (F.col("ordered") - F.coalesce("shipped", F.lit(0))).cast("bigint")
    return ordered.join(shipped, LINE, "left").select(*LINE, "order_date", wanted.alias("wanted")).where("wanted > 0")


def allocate(demand: DataFrame, products: DataFrame) -> DataFrame:
    """Give each product's stock to its orders, oldest first, and tell which orders can ship whole.

    What earlier days want is summed per day first and then added to the
    running total within the day. All orders of a best seller are therefore
    never sorted in one task. Negative stock counts as none.
    """
    stock = products.select(F.col("productCode").alias("product_id"), F.greatest(F.col("quantityInStock").cast("bigint"), F.lit(0)).alias("stock"))
    earlier_days = Window.partitionBy("product_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    days = demand.groupBy("product_id", "order_date").agg(F.sum("wanted").alias("in_day")).select(
        "product_id", "order_date", F.coalesce(F.sum("in_day").over(earlier_days), F.lit(0)).alias("before_day")
    )
    left_by_day = days.join(stock, "product_id").select("product_id", "order_date", (F.col("stock") - F.col("before_day")).alias("left"))
    same_day = Window.partitionBy("product_id", "order_date").orderBy("order_id").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("left") - F.coalesce("before", F.lit(0))
    given = demand.withColumn("before", F.sum("wanted").over(same_day)).join(left_by_day, ["product_id", "order_date"]).select(
        *LINE, "order_date", "wanted", F.greatest(F.least("wanted", left), F.lit(0)).alias("allocated")
    )
    short = given.withColumn("short", F.col("wanted") - F.col("allocated"))
    return short.withColumn("order_complete", F.max("short").over(Window.partitionBy("order_id")) == 0)
