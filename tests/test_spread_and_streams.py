"""Layouts that split hot products and years, event streams, the forecast, and delivery and return reports."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from starmart.operators import accounts
from starmart.operators import customers as customer_reports
from starmart.operators import quality, star
from starmart.plans import queries as q
from starmart.plans import reference_sql as ref
from starmart.session import new_run_folder
from starmart.sources import star_store
from tests.compare import assert_same


@pytest.fixture
def settings(spark):
    """Change session settings for one test."""
    before = {}

    def change(**values):
        for name, value in values.items():
            key = "spark.sql." + name.replace("__", ".")
            before[key] = spark.conf.get(key, None)
            spark.conf.set(key, value)

    yield change
    for key, value in before.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.mark.parametrize("query,sql", [
    (q.order_status_changes_by_day, ref.ORDER_STATUS_CHANGES_BY_DAY_SQL),
    (q.order_line_fulfilment, ref.ORDER_LINE_FULFILMENT_SQL),
    (q.product_returns, ref.PRODUCT_RETURNS_SQL),
], ids=["status_changes", "fulfilment", "returns"])
def test_matches_reference_sql(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


def test_lines_of_one_product_are_shared_by_tasks(spark, settings):
    settings(autoBroadcastJoinThreshold="-1", adaptive__autoBroadcastJoinThreshold="-1", adaptive__coalescePartitions__enabled="false")
    lines = spark.range(400).select(F.col("id").alias("order_id"), F.lit("P").alias("product_id"))
    joined = star.join_split(lines, spark.createDataFrame([("P", "Car")], "product_id string, name string"), "product_id", "order_id")
    assert joined.count() == 400
    assert joined.select(F.spark_partition_id()).distinct().count() > 1


def test_orders_of_one_customer_are_shared_by_tasks(spark, settings):
    settings(autoBroadcastJoinThreshold="-1", adaptive__autoBroadcastJoinThreshold="-1", adaptive__coalescePartitions__enabled="false")
    orders = spark.range(400).select(F.col("id").alias("orderNumber"), F.lit(7).cast("long").alias("customerNumber"), F.lit(dt.date(2004, 1, 1)).alias("orderDate"))
    lines = orders.select("orderNumber", F.lit("P").alias("productCode"), F.lit(1).alias("quantityOrdered"), F.lit(1).alias("priceEach"), F.lit(1).alias("orderLineNumber"))
    customers = spark.createDataFrame([(7, "Norway")], "customerNumber long, country string")
    plan = star.classify_lines(lines, orders, customers, lines.select("productCode"))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(cust_no#\d+L, __part#\d+", plan) and not re.search(r"hashpartitioning\(cust_no#\d+L, \d+\)", plan)


def test_parents_are_never_repeated_in_a_broadcast(spark, settings):
    """Few parents are broadcast once each; more of them are repeated, but then both sides are shuffled."""
    lines = spark.range(400).select(F.col("id").alias("order_id"), (F.col("id") % 50).alias("product_id"))
    products = spark.range(50).select(F.col("id").alias("product_id"), F.lit("Car").alias("name"))

    def joined_plan():
        joined = star.join_split(lines, products, "product_id", "order_id")
        assert joined.count() == 400
        return joined._jdf.queryExecution().executedPlan().toString()

    plan = joined_plan()
    assert "BroadcastHashJoin" in plan and "explode" not in plan
    settings(autoBroadcastJoinThreshold="100", adaptive__autoBroadcastJoinThreshold="10m")
    plan = joined_plan()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan and "explode" in plan


def test_customers_that_pack_well_are_not_broadcast(spark, settings):
    """Written to files, 200,000 customers of one country seem to be small; in memory they take many times that room."""
    folder = new_run_folder(spark, "packed-customers-test")
    spark.range(200_000).select(F.col("id").alias("customerNumber"), F.lit("Norway").alias("country")).write.parquet(folder)
    customers = spark.read.parquet(folder)
    settings(autoBroadcastJoinThreshold="4m", adaptive__autoBroadcastJoinThreshold="-1")
    assert star.fits_every_task(customers)
    orders = spark.range(400).select(F.col("id").alias("orderNumber"), F.col("id").alias("customerNumber"), F.lit(dt.date(2004, 1, 1)).alias("orderDate"))
    lines = orders.select("orderNumber", F.lit("P").alias("productCode"), F.lit(1).alias("quantityOrdered"), F.lit(1).alias("priceEach"), F.lit(1).alias("orderLineNumber"))
    classified = star.classify_lines(lines, orders, customers, lines.select("productCode"))
    assert classified.where("reason IS NULL").count() == 400
    plan = classified._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[cust_no#\d+L, __part#\d+", plan)


def test_credit_limits_of_many_customers_are_not_broadcast(spark, settings):
    folder = new_run_folder(spark, "credit-limits-test")
    limit = F.lit(10).cast("decimal(10,2)").alias("creditLimit")
    spark.range(200_000).select(F.col("id").alias("customerNumber"), limit).write.parquet(folder)
    customers = spark.read.parquet(folder)
    settings(autoBroadcastJoinThreshold="2m", adaptive__autoBroadcastJoinThreshold="-1")
    assert star.fits_every_task(customers)
    balance = spark.range(1_000_000).select(F.col("id").alias("customer_id"), (F.col("id") % 20).cast("decimal(38,2)").alias("balance"))
    over = customer_reports.credit_limit_exposure(balance, customers)
    assert over.count() == 200_000 * 9 // 20
    assert "BroadcastHashJoin" not in over._jdf.queryExecution().executedPlan().toString()


def test_names_of_many_customers_are_not_broadcast(spark, settings):
    """Customers meet the firm of their name by shuffling both sides, however small their files are."""
    folder = new_run_folder(spark, "firm-names-test")
    name = F.concat(F.lit("Firm "), (F.col("id") % 5 * 111).cast("string")).alias("customerName")
    spark.range(200_000).select(F.col("id").alias("customerNumber"), name, F.lit("Oslo").alias("city"), F.lit("Norway").alias("country")).write.parquet(folder)
    customers = spark.read.parquet(folder)
    settings(autoBroadcastJoinThreshold="4m", adaptive__autoBroadcastJoinThreshold="-1")
    assert star.fits_every_task(customers)
    firms = accounts.master_accounts(customers)
    assert {tuple(r) for r in firms.groupBy("master_id").count().collect()} == {(k, 40_000) for k in range(5)}
    plan = firms._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[country#\d+, city#\d+, name#\d+\]", plan), re.findall(r"\w+Join.*", plan)


def test_keys_of_many_customers_are_checked_without_a_broadcast(spark, settings):
    """The key check counts fact rows per key, so that it never needs all customers in one place."""
    folder = new_run_folder(spark, "fact-keys-test")
    spark.range(200_000).select(F.col("id").alias("customer_id"), F.lit("Norway").alias("country")).write.parquet(folder)
    customers = spark.read.parquet(folder)
    settings(autoBroadcastJoinThreshold="2m", adaptive__autoBroadcastJoinThreshold="-1")
    assert star.fits_every_task(customers.select("customer_id"))
    # Made up for this test: customer 200000 has two rows and no entry, and one row has no customer.
    buyers = spark.createDataFrame([(1,), (1,), (2,), (200_000,), (200_000,), (None,)], "customer_id long")
    fact = buyers.select("customer_id", F.lit("P").alias("product_id"), F.lit(20040101).alias("order_date_key"), F.lit(5).cast("long").alias("country_key"))
    report = quality.check_fact_keys({
        "fact_orders": fact, "dim_customers": customers, "dim_products": spark.createDataFrame([("P",)], "product_id string"),
        "dim_dates": spark.createDataFrame([(20040101,)], "date_key int"), "dim_countries": spark.createDataFrame([(5,)], "country_key long"),
    })
    assert {r.subject: r.observed for r in report.collect()} == {"fact_orders": 6, "customer_id": 3, "product_id": 0, "order_date_key": 0, "country_key": 0}
    plan = report.where("subject = 'customer_id'")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[\w+#\d+L\], \[\w+#\d+L\], LeftAnti", plan), re.findall(r"\w+Join.*", plan)


def test_a_year_is_written_by_several_tasks(spark, settings):
    settings(adaptive__advisoryPartitionSizeInBytes="2k")
    rows = spark.range(20000).select((20040101 + F.col("id") % 28).cast("int").alias("order_date_key"), F.col("id").alias("order_id"))
    folder = new_run_folder(spark, "years-test")
    star_store.write_table(rows, folder, "fact_orders", partition_by_year=True)
    written = spark.read.parquet(f"{folder}/fact_orders")
    assert written.count() == 20000
    assert written.select(F.input_file_name()).distinct().count() > 1
