"""Serving SQL over a registered star database.

The three serving statements are kept as SQL text and run unchanged against
the star tables registered by ``register_star``. The dashboard's filtered
top-N question is one statement with bound parameters, so filter values are
only ever values, never SQL.
"""

from __future__ import annotations

import contextlib
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

# The three serving statements, verbatim: a first look at the product
# catalog, the ten countries with the highest sales, and the detail table at
# (order date, product line, product name, country) grain.
PRODUCT_PREVIEW = """
SELECT
    product_id,
    product_name,
    product_line,
    product_vendor
FROM dim_products
LIMIT 20
"""

COUNTRY_TOTALS = """
SELECT
    dim_countries.country,
    SUM(fact_orders.sales_amount) AS total_sales
FROM fact_orders
JOIN dim_countries ON fact_orders.country_key = dim_countries.country_key
GROUP BY dim_countries.country
ORDER BY total_sales DESC
LIMIT 10
"""

SALES_DETAIL = """
SELECT
    dim_dates.full_date,
    dim_products.product_line,
    dim_products.product_name,
    dim_countries.country,
    SUM(fact_orders.sales_amount) AS total_sales
FROM fact_orders
JOIN dim_products ON fact_orders.product_id = dim_products.product_id
JOIN dim_countries ON fact_orders.country_key = dim_countries.country_key
JOIN dim_dates ON fact_orders.order_date_key = dim_dates.date_key
GROUP BY
    dim_dates.full_date,
    dim_products.product_line,
    dim_products.product_name,
    dim_countries.country
"""

# The dashboard as one statement. Every filter is a bound parameter; a NULL
# parameter disables its filter. Ties in sales go to the smaller name.
DASHBOARD_TOP_PRODUCTS = """
WITH detail AS (
""" + SALES_DETAIL + """
),
per_name AS (
    SELECT product_name, CAST(SUM(total_sales) AS DECIMAL(38,2)) AS total_sales
    FROM detail
    WHERE (:start_date IS NULL OR full_date >= :start_date)
      AND (:end_date IS NULL OR full_date <= :end_date)
      AND (:country IS NULL OR country = :country)
      AND (:product_line IS NULL OR product_line = :product_line)
    GROUP BY product_name
)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, product_name) AS INT) AS rank, product_name, total_sales
FROM (SELECT * FROM per_name ORDER BY total_sales DESC, product_name LIMIT :n)
"""


@contextlib.contextmanager
def using_database(spark: SparkSession, database: str):
    """Make ``database`` current for the block and restore the previous one afterwards."""
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous)


def query(spark: SparkSession, sql: str, database: str, args: dict | None = None) -> DataFrame:
    """Run SQL text against ``database``; the result is analysed while that database is current."""
    with using_database(spark, database):
        df = spark.sql(sql, args=args or None)
        df.schema  # resolve table names now, while the database is current
    return df


def serving_queries(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The three serving statements, each analysed against ``database``."""
    return {
        "product_preview": query(spark, PRODUCT_PREVIEW, database),
        "country_totals": query(spark, COUNTRY_TOTALS, database),
        "sales_detail": query(spark, SALES_DETAIL, database),
    }


def dashboard(
    spark: SparkSession,
    database: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    country: str | None = None,
    product_line: str | None = None,
    n: int = 10,
) -> DataFrame:
    """The dashboard's top-N products as one parameterised statement."""
    if n < 1:
        raise ValueError("n must be at least 1")
    args = {"start_date": start, "end_date": end, "country": country, "product_line": product_line, "n": n}
    return query(spark, DASHBOARD_TOP_PRODUCTS, database, args)
