"""Sales broken down by territory, period, product line, vendor and product.

Each breakdown first sums the fact by the dimension keys it needs, then joins
those few rows to the dimensions. The result equals grouping the joined
sales lines, because every fact key resolves to exactly one dimension row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import zero_total, strip, to_total
from starmart.operators.orders import customer_totals, key_date, order_totals



def _dates(star: dict[str, DataFrame]) -> DataFrame:
    return star["dim_dates"].select(F.col("date_key").alias("order_date_key"), "full_date", "year", "quarter")


def sales_by_territory(star: dict[str, DataFrame]) -> DataFrame:
    """Sales, orders and customers per territory (each customer has one country)."""
    per_customer = customer_totals(star["fact_orders"])
    return (
        per_customer.join(star["dim_countries"].select("country_key", "territory"), "country_key")
        .groupBy("territory")
        .agg(
            to_total(F.sum("total_sales")).alias("total_sales"),
            F.sum("order_count").cast("bigint").alias("order_count"),
            F.count(F.lit(1)).alias("customer_count"),
        )
    )


def sales_by_year_quarter(star: dict[str, DataFrame]) -> DataFrame:
    """Sales, orders and lines per calendar year and quarter (each order has one date)."""
    per_order = order_totals(star["fact_orders"])
    return (
        per_order.join(_dates(star), "order_date_key")
        .groupBy("year", "quarter")
        .agg(
            to_total(F.sum("order_value")).alias("total_sales"),
            F.count(F.lit(1)).alias("order_count"),
            F.sum("line_count").cast("bigint").alias("line_count"),
        )
    )


def _line_keyed(star: dict[str, DataFrame], *keys: str) -> DataFrame:
    """The fact summed by product and ``keys``, joined to the product line."""
    per_key = star["fact_orders"].groupBy("product_id", *keys).agg(
        F.sum("sales_amount").alias("sales"), F.sum("quantity_ordered").alias("units")
    )
    return per_key.join(star["dim_products"].select("product_id", "product_name", "product_line"), "product_id")


def monthly_sales_by_product_line(star: dict[str, DataFrame]) -> DataFrame:
    """Sales and units per product line and calendar month."""
    return (
        _line_keyed(star, "order_date_key")
        .groupBy("product_line", F.trunc(key_date(), "month").alias("month"))
        .agg(to_total(F.sum("sales")).alias("total_sales"), F.sum("units").cast("bigint").alias("units"))
    )


def _country_totals(star: dict[str, DataFrame]) -> DataFrame:
    per_customer = customer_totals(star["fact_orders"])
    per_key = per_customer.groupBy("country_key").agg(
        F.sum("total_sales").alias("total_sales"), F.sum("order_count").alias("order_count")
    )
    return per_key.join(star["dim_countries"], "country_key")


def sales_rollup_territory_country(star: dict[str, DataFrame]) -> DataFrame:
    """Country rows, territory subtotals and a grand total in one result."""
    g = _country_totals(star).rollup("territory", "country").agg(
        to_total(F.sum("total_sales")).alias("total_sales"),
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "country").when(F.col("gid") == 1, "territory").otherwise("all")
    return g.select(level.alias("level"), "territory", "country", "total_sales", "order_count")


def _line_year(star: dict[str, DataFrame]) -> DataFrame:
    return (
        _line_keyed(star, "order_date_key")
        .groupBy("product_line", F.year(key_date()).cast("int").alias("year"))
        .agg(to_total(F.sum("sales")).alias("total_sales"))
    )


def yoy_growth_by_product_line(star: dict[str, DataFrame]) -> DataFrame:
    """Each product line's yearly sales against the calendar year before."""
    cur = _line_year(star)
    prior = cur.select("product_line", (F.col("year") + 1).alias("year"), F.col("total_sales").alias("prior_sales"))
    return cur.join(prior, ["product_line", "year"], "left").select(
        "product_line",
        "year",
        "total_sales",
        "prior_sales",
        F.when(F.col("prior_sales") != 0, (F.col("total_sales") - F.col("prior_sales")).cast("double") / F.col("prior_sales").cast("double")).alias(
            "growth"
        ),
    )


def sales_pivot_line_year(star: dict[str, DataFrame], years: tuple[int, ...] = (2003, 2004, 2005)) -> DataFrame:
    """Product line by year sales, one column per listed year, 0.00 where none."""
    wide = _line_year(star).groupBy("product_line").pivot("year", list(years)).agg(F.sum("total_sales"))
    return wide.select(
        "product_line", *[F.coalesce(to_total(F.col(str(y))), zero_total()).alias(f"sales_{y}") for y in years]
    )


def running_sales_by_country(star: dict[str, DataFrame]) -> DataFrame:
    """Monthly sales per country with the running total; the window is per country over months."""
    per_key = star["fact_orders"].groupBy("country_key", F.trunc(key_date(), "month").alias("month")).agg(
        F.sum("sales_amount").alias("s")
    )
    monthly = per_key.join(star["dim_countries"].select("country_key", "country"), "country_key").select(
        "country", "month", to_total("s").alias("month_sales")
    )
    w = Window.partitionBy("country").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_sales", to_total(F.sum("month_sales").over(w)))


def territory_share(star: dict[str, DataFrame]) -> DataFrame:
    """Each country's share of its territory's sales."""
    c = _country_totals(star).select("territory", "country", to_total("total_sales").alias("total_sales"))
    w = Window.partitionBy("territory")
    return c.withColumn("territory_sales", to_total(F.sum("total_sales").over(w))).withColumn(
        "share", F.when(F.col("territory_sales") != 0, F.col("total_sales").cast("double") / F.col("territory_sales").cast("double"))
    )


def top_products_per_country(star: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """The n best-selling product names in each country.

    The rank filter is planned as a per-task group limit before the shuffle,
    so a large country never sends all its products to one task.
    """
    per_key = star["fact_orders"].groupBy("country_key", "product_id").agg(F.sum("sales_amount").alias("s"))
    named = (
        per_key.join(star["dim_products"].select("product_id", "product_name"), "product_id")
        .join(star["dim_countries"].select("country_key", "country"), "country_key")
        .groupBy("country", "product_name")
        .agg(to_total(F.sum("s")).alias("total_sales"))
    )
    w = Window.partitionBy("country").orderBy(F.desc("total_sales"), F.asc("product_name"))
    return (
        named.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("country", "rank", "product_name", "total_sales")
    )


def _product_facts(fact: DataFrame, products: DataFrame) -> DataFrame:
    per_product = fact.groupBy("product_id").agg(
        F.sum("sales_amount").alias("sales"), F.sum("quantity_ordered").alias("units")
    )
    cat = products.select(
        F.col("productCode").alias("product_id"), strip("productLine").alias("product_line"), "MSRP", "buyPrice"
    )
    return per_product.join(cat, "product_id")


def price_vs_msrp_discount(fact: DataFrame, products: DataFrame) -> DataFrame:
    """List value at MSRP against actual sales, and the discount, per product line."""
    g = _product_facts(fact, products).groupBy("product_line").agg(
        to_total(F.sum(F.col("units") * F.col("MSRP"))).alias("list_value"), to_total(F.sum("sales")).alias("total_sales")
    )
    return g.withColumn(
        "discount",
        F.when(F.col("list_value") != 0, F.lit(1.0) - F.col("total_sales").cast("double") / F.col("list_value").cast("double")),
    )


def product_margin_by_line(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost at buy price and gross margin per product line."""
    g = _product_facts(fact, products).groupBy("product_line").agg(
        to_total(F.sum("sales")).alias("revenue"), to_total(F.sum(F.col("units") * F.col("buyPrice"))).alias("cost")
    )
    return g.select(
        "product_line",
        "revenue",
        "cost",
        to_total(F.col("revenue") - F.col("cost")).alias("margin"),
        F.when(F.col("revenue") != 0, (F.col("revenue") - F.col("cost")).cast("double") / F.col("revenue").cast("double")).alias(
            "margin_pct"
        ),
    )


def sales_by_vendor(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Products, units and sales per trimmed vendor, vendors without sales included."""
    per_product = fact.groupBy("product_id").agg(
        F.sum("sales_amount").alias("sales"), F.sum("quantity_ordered").alias("units")
    )
    cat = products.select(F.col("productCode").alias("product_id"), strip("productVendor").alias("vendor"))
    return (
        cat.join(per_product, "product_id", "left")
        .groupBy("vendor")
        .agg(
            F.count_distinct("product_id").alias("product_count"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(to_total(F.sum("sales")), zero_total()).alias("total_sales"),
        )
    )


def inventory_cover(
    fact: DataFrame, products: DataFrame, as_of: dt.date = dt.date(2005, 12, 31), window_days: int = 90
) -> DataFrame:
    """Days of stock left per product at the demand of the last ``window_days`` days."""
    first = as_of - dt.timedelta(days=window_days - 1)
    lo, hi = int(first.strftime("%Y%m%d")), int(as_of.strftime("%Y%m%d"))
    recent = (
        fact.where(F.col("order_date_key").between(lo, hi))
        .groupBy("product_id")
        .agg(F.sum("quantity_ordered").alias("units_window"))
    )
    cat = products.select(F.col("productCode").alias("product_id"), F.col("quantityInStock").cast("int").alias("quantity_in_stock"))
    units = F.coalesce(F.col("units_window"), F.lit(0)).cast("bigint")
    return cat.join(recent, "product_id", "left").select(
        "product_id",
        "quantity_in_stock",
        units.alias("units_window"),
        F.when(units > 0, F.col("quantity_in_stock") * F.lit(float(window_days)) / units).alias("days_of_cover"),
    )
