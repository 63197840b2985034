"""The serving questions: sales by country, product line, product and date, and the dashboard.

Each function takes the star (``dict`` of DataFrames) or the sales detail.
Where only a dimension attribute is needed, the fact is first summed by its
key, so the join to the dimension sees one row per key instead of one per
order line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import as_datetime, to_total

DETAIL_KEYS = ["full_date", "product_line", "product_name", "country"]


def _ranked(df: DataFrame, order: list, n: int | None = None) -> DataFrame:
    """Add rank 1..k by ``order`` and keep the first ``n`` when given.

    A top-n keeps only n rows per task before the single final sort, so no
    task ever holds more than n rows of another's.
    """
    if n is not None:
        df = df.orderBy(*order).limit(n)
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def sales_by_country(star: dict[str, DataFrame]) -> DataFrame:
    """Total sales per cleaned country that has sales."""
    per_key = star["fact_orders"].groupBy("country_key").agg(F.sum("sales_amount").alias("total_sales"))
    return per_key.join(star["dim_countries"], "country_key").select(
        "country", to_total("total_sales").alias("total_sales")
    )


def top_countries(star: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """The n countries with the highest sales; ties ordered by country."""
    return _ranked(sales_by_country(star), [F.desc("total_sales"), F.asc("country")], n).select(
        "rank", "country", "total_sales"
    )


def sales_detail(star: dict[str, DataFrame]) -> DataFrame:
    """Total sales by order date, product line, product name and country.

    The fact is summed by its three keys first; product codes sharing a name
    merge in the second, much smaller aggregation.
    """
    per_key = star["fact_orders"].groupBy("order_date_key", "product_id", "country_key").agg(
        F.sum("sales_amount").alias("total_sales")
    )
    joined = (
        per_key.join(star["dim_products"].select("product_id", "product_name", "product_line"), "product_id")
        .join(star["dim_countries"].select("country_key", "country"), "country_key")
        .join(star["dim_dates"].select(F.col("date_key").alias("order_date_key"), "full_date"), "order_date_key")
    )
    return joined.groupBy(*DETAIL_KEYS).agg(to_total(F.sum("total_sales")).alias("total_sales"))


def ordered_between(star: dict[str, DataFrame], start: dt.date, end: dt.date) -> dict[str, DataFrame]:
    """The star with only the fact rows of a date range, cut by date key where a written fact is read."""
    first, last = (int(day.strftime("%Y%m%d")) for day in (start, end))
    return {**star, "fact_orders": star["fact_orders"].where(F.col("order_date_key").between(first, last))}


def sales_by_product_line(star: dict[str, DataFrame]) -> DataFrame:
    """Total sales per product line, ranked from the best seller."""
    per_key = star["fact_orders"].groupBy("product_id").agg(F.sum("sales_amount").alias("total_sales"))
    lines = (
        per_key.join(star["dim_products"].select("product_id", "product_line"), "product_id")
        .groupBy("product_line")
        .agg(to_total(F.sum("total_sales")).alias("total_sales"))
    )
    return _ranked(lines, [F.desc("total_sales"), F.asc("product_line")]).select("product_line", "total_sales", "rank")


def sales_by_product(detail: DataFrame) -> DataFrame:
    """Total sales per product name over the given detail rows."""
    return detail.groupBy("product_name").agg(to_total(F.sum("total_sales")).alias("total_sales"))


def filter_sales(
    detail: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    country: str | None = None,
    product_line: str | None = None,
) -> DataFrame:
    """Detail rows meeting every given filter; dates inclusive, ``None`` means no filter."""
    out = detail
    if start is not None:
        out = out.where(F.col("full_date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("full_date") <= F.lit(end).cast("date"))
    if country is not None:
        out = out.where(F.col("country") == F.lit(country))
    if product_line is not None:
        out = out.where(F.col("product_line") == F.lit(product_line))
    return out


def top_products(
    detail: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    country: str | None = None,
    product_line: str | None = None,
    n: int = 10,
) -> DataFrame:
    """The dashboard: filter the detail, sum per product name, keep the n best sellers."""
    if n < 1:
        raise ValueError("n must be at least 1")
    per_name = sales_by_product(filter_sales(detail, start, end, country, product_line))
    return _ranked(per_name, [F.desc("total_sales"), F.asc("product_name")], n).select(
        "rank", "product_name", "total_sales"
    )


def published_top_products(
    star: dict[str, DataFrame], start: dt.date, end: dt.date, country: str | None = None, product_line: str | None = None, n: int = 10
) -> DataFrame:
    """The dashboard answered from a written star; only fact rows of the date range are read."""
    return top_products(sales_detail(ordered_between(star, start, end)), start, end, country, product_line, n)


def filter_options(detail: DataFrame) -> DataFrame:
    """The dashboard filters' choices as (filter, value) rows, computed in one distributed pass."""
    countries = detail.select(F.lit("country").alias("filter"), F.col("country").alias("value")).distinct()
    lines = detail.select(F.lit("product_line").alias("filter"), F.col("product_line").alias("value")).distinct()
    bounds = detail.agg(F.min("full_date").alias("first_date"), F.max("full_date").alias("last_date")).select(
        F.explode(
            F.array(
                F.struct(F.lit("first_date").alias("filter"), F.date_format("first_date", "yyyy-MM-dd").alias("value")),
                F.struct(F.lit("last_date").alias("filter"), F.date_format("last_date", "yyyy-MM-dd").alias("value")),
            )
        ).alias("o")
    ).select("o.filter", "o.value").where(F.col("value").isNotNull())
    return countries.unionByName(lines).unionByName(bounds)


def product_preview(star: dict[str, DataFrame], n: int = 20) -> DataFrame:
    """The n products with the smallest product_id."""
    return star["dim_products"].orderBy("product_id").limit(n)


def detail_as_datetime(detail: DataFrame, start: dt.datetime | str | None = None, end: dt.datetime | str | None = None) -> DataFrame:
    """Detail rows with the date as a zone-free datetime, filtered by an inclusive datetime range."""
    out = detail.select(as_datetime("full_date").alias("order_time"), "product_line", "product_name", "country", "total_sales")
    if start is not None:
        out = out.where(F.col("order_time") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        out = out.where(F.col("order_time") <= F.lit(end).cast("timestamp_ntz"))
    return out
