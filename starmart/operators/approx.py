"""Summaries of the sales: distinct customers, order-value quantiles, heavy-hitter products.

Every task summarizes its own rows first, so that little is shuffled:

* distinct customers: an exact count, since tasks already reduce the lines to
  one row per customer and country;
* quantiles: the Greenwald-Khanna sketch behind ``percentile_approx``, which
  returns a value that occurs in the data;
* heavy hitters: per-product line counts combined map-side, so a product
  holding a third of all lines costs one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import TOTAL
from starmart.operators.orders import order_totals

# Rank accuracy of the quantile sketch: rank error at most 1 / QUANTILE_ACCURACY of the count.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def distinct_customers_by_country(sales_lines: DataFrame) -> DataFrame:
    """Distinct customers per country."""
    return (
        sales_lines.where(F.col("customer_id").isNotNull()).select("country", "customer_id").distinct()
        .groupBy("country").agg(F.count(F.lit(1)).alias("approx_customers"))
    )


def order_value_quantiles(fact: DataFrame, countries: DataFrame, quantiles: tuple[float, ...] = QUANTILES) -> DataFrame:
    """Approximate quantiles of order value per territory, with the exact order count."""
    orders = order_totals(fact).join(countries.select("country_key", "territory"), "country_key")
    per_territory = orders.groupBy("territory").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.percentile_approx("order_value", list(quantiles), QUANTILE_ACCURACY).alias("values"),
    )
    return per_territory.select(
        "territory",
        "order_count",
        F.posexplode("values").alias("i", "value"),
    ).select(
        "territory",
        F.element_at(F.array(*[F.lit(q) for q in quantiles]), F.col("i") + 1).alias("q"),
        "order_count",
        F.col("value").cast(TOTAL).alias("value"),
    )


def heavy_hitter_products(fact: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Products holding at least ``threshold`` of all fact lines, with their line counts and share.

    The total line count is one scalar computed first; the per-product counts
    are then filtered against it as a literal.
    """
    n = fact.count()
    per_product = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    return per_product.where(F.col("est_lines") >= F.lit(threshold * n)).select(
        "product_id", "est_lines", (F.col("est_lines") / F.lit(float(max(n, 1)))).alias("share")
    )
