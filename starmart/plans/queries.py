"""One ``(spark, root)`` entry point per named query.

``root`` is a folder holding the raw tables as ``{table}.parquet``. Each
function binds the raw tables lazily, builds what it needs and returns a
DataFrame without running it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.contracts import SOURCE_TABLES, STAR_TABLES
from starmart.functions.columns import to_total
from starmart.operators import (
    approx, basket, breakdowns, customers, line_changes, orders, profile, quality, receivables, serving, star, stock,
)
from starmart.plans import etl, late_data, loading, serving_sql
from starmart.session import new_run_folder, shared_root
from starmart.sources import dump, star_store
from starmart.sources.raw import available_tables, read_source, readable_tables


def _star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return star.build_star(read_source(spark, root))


def _detail(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The sales detail of the orders in a date range; the range is applied where the orders are read."""
    src = read_source(spark, root)
    if start is not None and end is not None:
        src["orderheaders"] = src["orderheaders"].where(F.col("orderDate").between(F.lit(start), F.lit(end)))
    return serving.sales_detail(star.build_star(src))


# --- star tables -----------------------------------------------------------


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    src = read_source(spark, root)
    return star.fact_orders(src["orderdetails"], src["orderheaders"], src["customers"], src["products"])


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    src = read_source(spark, root)
    countries = star.dim_countries(src["customers"], src["employees"], src["offices"])
    return star.dim_customers(src["customers"], countries)


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_products(read_source(spark, root)["products"])


def dim_dates(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_dates(read_source(spark, root)["orderheaders"])


def dim_countries(spark: SparkSession, root: str) -> DataFrame:
    src = read_source(spark, root)
    return star.dim_countries(src["customers"], src["employees"], src["offices"])


def customer_territory(spark: SparkSession, root: str) -> DataFrame:
    src = read_source(spark, root)
    return star.customer_territory(src["customers"], src["employees"], src["offices"]).drop("country_group")


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    return star.clean_text(read_source(spark, root)["customers"])


def order_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    src = read_source(spark, root)
    return star.order_line_quarantine(src["orderdetails"], src["orderheaders"], src["customers"], src["products"])


def star_join(spark: SparkSession, root: str) -> DataFrame:
    return star.star_join(_star(spark, root))


# --- serving ---------------------------------------------------------------


def sales_by_country(spark: SparkSession, root: str) -> DataFrame:
    return serving.sales_by_country(_star(spark, root))


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    return serving.top_countries(_star(spark, root), 10)


def sales_detail(spark: SparkSession, root: str) -> DataFrame:
    return _detail(spark, root)


def sales_by_product_line(spark: SparkSession, root: str) -> DataFrame:
    return serving.sales_by_product_line(_star(spark, root))


def sales_by_product(spark: SparkSession, root: str) -> DataFrame:
    return serving.sales_by_product(_detail(spark, root))


def dashboard_top_products(spark: SparkSession, root: str) -> DataFrame:
    start, end = dt.date(2004, 1, 1), dt.date(2005, 6, 30)
    return serving.top_products(
        _detail(spark, root, start, end), start=start, end=end, country="USA", product_line="Roadsters", n=10
    )


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    return serving.filter_options(_detail(spark, root))


def product_preview(spark: SparkSession, root: str) -> DataFrame:
    return serving.product_preview(_star(spark, root), 20)


def filter_date_range(spark: SparkSession, root: str) -> DataFrame:
    start, end = dt.date(2004, 1, 1), dt.date(2004, 12, 31)
    return serving.filter_sales(_detail(spark, root, start, end), start=start, end=end)


def filter_country(spark: SparkSession, root: str) -> DataFrame:
    return serving.filter_sales(_detail(spark, root), country="France")


def filter_product_line(spark: SparkSession, root: str) -> DataFrame:
    return serving.filter_sales(_detail(spark, root), product_line="Motorbikes")


def sales_detail_datetime(spark: SparkSession, root: str) -> DataFrame:
    start, end = dt.datetime(2004, 3, 1), dt.datetime(2004, 6, 30)
    return serving.detail_as_datetime(_detail(spark, root, start.date(), end.date()), start=start, end=end)


# --- customers -------------------------------------------------------------


def _fact_and_customers(spark: SparkSession, root: str):
    s = _star(spark, root)
    return s["fact_orders"], s["dim_customers"]


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    fact, dc = _fact_and_customers(spark, root)
    return customers.top_customers(fact, dc, 10)


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    fact, dc = _fact_and_customers(spark, root)
    return customers.customer_order_summary(fact, dc)


def sales_rep_performance(spark: SparkSession, root: str) -> DataFrame:
    src = read_source(spark, root)
    return customers.sales_rep_performance(_star(spark, root)["fact_orders"], src["customers"], src["employees"])


def office_sales(spark: SparkSession, root: str) -> DataFrame:
    src = read_source(spark, root)
    return customers.office_sales(_star(spark, root)["fact_orders"], src["customers"], src["employees"], src["offices"])


def payment_check_dedup(spark: SparkSession, root: str) -> DataFrame:
    return customers.payment_check_dedup(read_source(spark, root)["payments"])


def customer_balance(spark: SparkSession, root: str) -> DataFrame:
    fact, dc = _fact_and_customers(spark, root)
    return customers.customer_balance(fact, dc, read_source(spark, root)["payments"])


def credit_limit_exposure(spark: SparkSession, root: str) -> DataFrame:
    src = read_source(spark, root)
    return customers.credit_limit_exposure(customer_balance(spark, root), src["customers"])


def order_payment_matching(spark: SparkSession, root: str) -> DataFrame:
    return receivables.order_payment_matching(fact_orders(spark, root), read_source(spark, root)["payments"])


def payment_aging(spark: SparkSession, root: str) -> DataFrame:
    return receivables.payment_aging(customer_balance(spark, root), read_source(spark, root)["payments"], dt.date(2005, 12, 31))


def customer_rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    shared_root(spark)
    return customers.customer_rfm_segments(_star(spark, root)["fact_orders"], dt.date(2006, 1, 1))


def churned_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.churned_customers(_star(spark, root)["fact_orders"], dt.date(2006, 1, 1), 180)


def new_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return customers.new_customers_by_month(_star(spark, root)["fact_orders"])


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.cohort_retention(_star(spark, root)["fact_orders"])


def days_between_orders(spark: SparkSession, root: str) -> DataFrame:
    return customers.days_between_orders(_star(spark, root)["fact_orders"])


# --- orders ----------------------------------------------------------------


def _merged(spark: SparkSession, root: str) -> DataFrame:
    src = read_source(spark, root)
    return orders.order_status_merge(src["orderheaders"], src["order_changes"])


def order_status_merge(spark: SparkSession, root: str) -> DataFrame:
    """The merged order table, written to a fresh folder under the shared root and read back."""
    return orders.publish_merged(spark, _merged(spark, root), new_run_folder(spark, "order_status"))


def order_status_changes_by_day(spark: SparkSession, root: str) -> DataFrame:
    src = read_source(spark, root, ("orderheaders", "order_changes"))
    return orders.status_changes_by_day(src["orderheaders"], src["order_changes"])


def order_line_fulfilment(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries and returns per order line; changes without a line are written to a folder of their own."""
    fact, changes = fact_orders(spark, root), spark.read.parquet(f"{root}/line_changes.parquet")
    line_changes.unmatched_changes(fact, changes).write.parquet(new_run_folder(spark, "unmatched-line-changes"))
    return line_changes.fulfilment(fact, changes)


def stock_allocation(spark: SparkSession, root: str) -> DataFrame:
    changes = spark.read.parquet(f"{root}/line_changes.parquet")
    demand = stock.open_demand(fact_orders(spark, root), _merged(spark, root), changes)
    return stock.allocate(demand, read_source(spark, root, ("products",))["products"])


def month_end_order_status(spark: SparkSession, root: str) -> DataFrame:
    src = read_source(spark, root, ("orderheaders", "order_changes"))
    return orders.month_end_status(src["orderheaders"], src["order_changes"])


def product_returns(spark: SparkSession, root: str) -> DataFrame:
    return line_changes.product_returns(fact_orders(spark, root), spark.read.parquet(f"{root}/line_changes.parquet"))


def late_shipments_by_month(spark: SparkSession, root: str) -> DataFrame:
    return orders.late_shipments_by_month(_merged(spark, root), read_source(spark, root)["orderheaders"])


def fulfillment_days_by_territory(spark: SparkSession, root: str) -> DataFrame:
    src = read_source(spark, root)
    return orders.fulfillment_days_by_territory(
        _merged(spark, root), src["orderheaders"], src["customers"], _star(spark, root)["dim_countries"]
    )


def order_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_status_summary(_merged(spark, root), _star(spark, root)["fact_orders"])


def order_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_size_distribution(_star(spark, root)["fact_orders"], "1000.00")


# --- breakdowns ------------------------------------------------------------


def sales_by_territory(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.sales_by_territory(_star(spark, root))


def sales_by_year_quarter(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.sales_by_year_quarter(_star(spark, root))


def monthly_sales_by_product_line(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.monthly_sales_by_product_line(_star(spark, root))


def sales_rollup_territory_country(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.sales_rollup_territory_country(_star(spark, root))


def yoy_growth_by_product_line(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.yoy_growth_by_product_line(_star(spark, root))


def sales_pivot_line_year(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.sales_pivot_line_year(_star(spark, root), (2003, 2004, 2005))


def running_sales_by_country(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.running_sales_by_country(_star(spark, root))


def territory_share(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.territory_share(_star(spark, root))


def top_products_per_country(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.top_products_per_country(_star(spark, root), 5)


def price_vs_msrp_discount(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.price_vs_msrp_discount(_star(spark, root)["fact_orders"], read_source(spark, root)["products"])


def product_margin_by_line(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.product_margin_by_line(_star(spark, root)["fact_orders"], read_source(spark, root)["products"])


def sales_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.sales_by_vendor(_star(spark, root)["fact_orders"], read_source(spark, root)["products"])


def inventory_cover(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.inventory_cover(
        _star(spark, root)["fact_orders"], read_source(spark, root)["products"], dt.date(2005, 12, 31), 90
    )


# --- data quality on the raw tables ---------------------------------------

# Minimum row counts of the source tables: the fixed lookup tables must be
# complete, every growing table must hold at least one row.
MIN_ROWS = {
    "offices": 13,
    "employees": 100,
    "productlines": 9,
    "products": 1,
    "customers": 1,
    "orderheaders": 1,
    "orderdetails": 1,
    "payments": 1,
}


def _source(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_source(spark, root, SOURCE_TABLES)


def dq_expected_tables(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_tables(spark, readable_tables(spark, root, SOURCE_TABLES))


def dq_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.row_counts(read_source(spark, root))


def dq_min_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_min_rows(_source(spark, root), MIN_ROWS)


def dq_fk_orphans(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_keys(read_source(spark, root, SOURCE_TABLES + ("order_changes",)))


def dq_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(_source(spark, root))


def dq_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_source(spark, root))


def dq_type_bounds(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_types(_source(spark, root))


def dq_business_rules(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_rules(_source(spark, root))


def source_reports(spark: SparkSession, root: str) -> list[DataFrame]:
    """Every source check's report over the raw tables."""
    src = read_source(spark, root, SOURCE_TABLES + ("order_changes",))
    return quality.source_checks(spark, src, available_tables(spark, root), MIN_ROWS)


def dq_gate(spark: SparkSession, root: str) -> DataFrame:
    """The gate's verdict row; failed checks are logged and the report is computed once."""
    report = quality._union(source_reports(spark, root)).checkpoint()
    quality.exit_code(report)
    return quality.gate(report)


def source_load_validate(spark: SparkSession, root: str) -> DataFrame:
    """Load the typed source tables into a fresh folder, then gate them; one row per table."""
    out = new_run_folder(spark, "source")
    loaded = loading.load_source(spark, _source(spark, root), out)
    return loading.validate_loaded(spark, loaded, out, MIN_ROWS)[0]


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_profile(_source(spark, root))


# --- ETL, sinks and the catalog -------------------------------------------


def _written_star(spark: SparkSession, root: str, partition_by_year: bool = False) -> tuple[str, DataFrame, DataFrame]:
    out = new_run_folder(spark, "star")
    status, metrics = etl.run_etl(spark, read_source(spark, root), out, partition_by_year=partition_by_year)
    return out, status, metrics


def star_etl(spark: SparkSession, root: str) -> DataFrame:
    return _written_star(spark, root)[1]


def load_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _written_star(spark, root)[2]


def parquet_star_sink(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_folder(spark, "sink")
    star_store.write_star(_star(spark, root), out)
    return star_store.describe_written(spark, out)


def catalog_scan(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_folder(spark, "catalog")
    star_store.write_star(_star(spark, root), out)
    tables = star_store.register_star(spark, out, "starmart_star")
    return star_store.row_counts(tables)


def _registered(spark: SparkSession, root: str) -> str:
    out = new_run_folder(spark, "serving")
    star_store.write_star(_star(spark, root), out)
    star_store.register_star(spark, out, "starmart_serving")
    return "starmart_serving"


def sql_query(spark: SparkSession, root: str) -> DataFrame:
    database = _registered(spark, root)
    results = serving_sql.serving_queries(spark, database)
    for name in ("product_preview", "country_totals"):
        results[name].collect()  # both must succeed; only the detail rows are returned
    return results["sales_detail"].select(
        "full_date", "product_line", "product_name", "country", to_total("total_sales").alias("total_sales")
    )


def sql_parameterized(spark: SparkSession, root: str) -> DataFrame:
    return serving_sql.dashboard(
        spark, _registered(spark, root), start=dt.date(2004, 1, 1), end=dt.date(2005, 6, 30),
        country="USA", product_line="Roadsters", n=10,
    )


def star_publish_atomic(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_folder(spark, "published")
    return etl.publish(spark, read_source(spark, root), out, "v0001")


def star_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Write the star flat and split by order year, and compare the two year by year."""
    flat, _, _ = _written_star(spark, root)
    by_year, status, _ = _written_star(spark, root, partition_by_year=True)
    if not status.where(F.col("status") != etl.SUCCEEDED).isEmpty():
        raise RuntimeError(f"the year-split star under {by_year} failed its checks")
    return star_store.compare_layouts(spark, flat, by_year)


def reprocess_years(spark: SparkSession, root: str) -> DataFrame:
    """Write a year-split star, then rebuild the 2004 fact rows in place."""
    out, _, _ = _written_star(spark, root, partition_by_year=True)
    return etl.reprocess(spark, read_source(spark, root), out, [2004], "starmart_reprocess")


# --- the archive dump -------------------------------------------------------


def dump_ingest(spark: SparkSession, root: str) -> DataFrame:
    return dump.read_dump(read_source(spark, root, ("dump_lines",))["dump_lines"], "customers")


def dump_ingest_payments(spark: SparkSession, root: str) -> DataFrame:
    return dump.read_dump(read_source(spark, root, ("dump_lines",))["dump_lines"], "payments")


def dump_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write customers and payments as dump text and read both back from it."""
    src = read_source(spark, root, ("customers", "payments"))
    text = dump.write_dump(spark, src, new_run_folder(spark, "dump"))
    parts = [dump.read_dump(text, table).withColumn("table_name", F.lit(table)) for table in src]
    both = parts[0].unionByName(parts[1], allowMissingColumns=True)
    return both.select("table_name", *[c for c in both.columns if c != "table_name"])


# --- data quality on the written star ---------------------------------------


def dq_schema_contract(spark: SparkSession, root: str) -> DataFrame:
    out = _written_star(spark, root)[0]
    return quality.check_schema({t: spark.read.parquet(f"{out}/{t}") for t in STAR_TABLES})


def dq_outputs_exist(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_outputs(spark, _written_star(spark, root)[0])


def dq_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_fact_keys(star_store.read_star(spark, _written_star(spark, root)[0]))


def dq_sales_amount(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_sales_amount(star_store.read_table(spark, _written_star(spark, root)[0], "fact_orders"))


# --- approximate summaries, baskets and the management tree -----------------


def approx_distinct_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    return approx.distinct_customers_by_country(star.star_join(_star(spark, root)))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return approx.order_value_quantiles(s["fact_orders"], s["dim_countries"])


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.heavy_hitter_products(_star(spark, root)["fact_orders"], 0.01)


def product_pairs(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return basket.product_pairs(s["fact_orders"], s["dim_products"], 0.01)


# --- learned models -----------------------------------------------------------
