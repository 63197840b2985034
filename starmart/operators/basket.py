"""Market-basket pairs: products bought together, with support, confidence and lift.

Counting follows Apriori's pruning. A pair can only reach the minimum support
if both of its items do, so items are counted first and every basket is cut
down to its frequent items before any pair is formed. The number of frequent
items is bounded by (mean basket size) / min_support, which bounds both the
broadcast list of frequent items and the pairs any one order can produce.
Pair counts are then combined map-side like any other aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.star import join_split


def baskets(fact: DataFrame, products: DataFrame) -> DataFrame:
    """One ``(order_id, item)`` row per distinct product name in each order."""
    items = products.select("product_id", F.col("product_name").alias("item"))
    lines = fact.select("order_id", "product_id")
    return join_split(lines, items, "product_id", "order_id").select("order_id", "item").distinct()


def product_pairs(fact: DataFrame, products: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Pairs ``product_a < product_b`` bought together in at least ``min_support`` of all orders."""
    n_orders = fact.select("order_id").distinct().count()
    floor = min_support * n_orders
    items = baskets(fact, products)
    item_orders = items.groupBy("item").agg(F.count(F.lit(1)).alias("orders"))
    frequent = item_orders.where(F.col("orders") >= F.lit(floor))
    kept = items.join(F.broadcast(frequent.select("item")), "item", "left_semi")
    a, b = kept.alias("a"), kept.alias("b")
    together = (
        a.join(b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.item") < F.col("b.item")))
        .groupBy(F.col("a.item").alias("product_a"), F.col("b.item").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("together"))
        .where(F.col("together") >= F.lit(floor))
    )
    fa = F.broadcast(frequent.select(F.col("item").alias("product_a"), F.col("orders").alias("orders_a")))
    fb = F.broadcast(frequent.select(F.col("item").alias("product_b"), F.col("orders").alias("orders_b")))
    n = F.lit(float(max(n_orders, 1)))
    return (
        together.join(fa, "product_a")
        .join(fb, "product_b")
        .select(
            "product_a",
            "product_b",
            "together",
            (F.col("together") / n).alias("support"),
            (F.col("together") / F.col("orders_a")).alias("confidence_ab"),
            (F.col("together") / F.col("orders_b")).alias("confidence_ba"),
            ((F.col("together") / n) / ((F.col("orders_a") / n) * (F.col("orders_b") / n))).alias("lift"),
        )
    )
