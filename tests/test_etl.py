"""Laws of the ETL jobs: dry runs, atomic publishing, year reprocessing, quality faults and plan shape."""

import datetime as dt

from pyspark.sql import functions as F

from starmart.operators import quality, star
from starmart.plans import etl, queries
from starmart.session import new_run_folder
from starmart.sources import star_store
from starmart.sources.raw import read_source


def test_dry_run_writes_nothing(spark, odd):
    root = new_run_folder(spark, "dry")
    status, metrics = etl.run_etl(spark, read_source(spark, odd), root, dry_run=True)
    assert metrics is None
    assert sorted(r["table_name"] for r in status.collect()) == sorted(star_store.STAR_TABLES)
    assert all(r["row_count"] is None for r in status.collect())
    from starmart.sources.raw import available_tables

    assert available_tables(spark, root) == []


def test_etl_succeeds_and_metrics_match_written(spark, odd):
    root = new_run_folder(spark, "etl")
    status, metrics = etl.run_etl(spark, read_source(spark, odd), root)
    assert {r["status"] for r in status.collect()} == {"SUCCEEDED"}
    written = star_store.read_star(spark, root)
    m = {r["table_name"]: r for r in metrics.collect()}
    for t, df in written.items():
        assert m[t]["row_count"] == df.count()
    total = written["fact_orders"].agg(F.sum("sales_amount")).first()[0]
    assert m["fact_orders"]["total_sales"] == total
    quarantined = spark.read.parquet(f"{root}/{etl.QUARANTINE}")
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_failed_publish_keeps_old_version_and_republish_is_a_no_op(spark, odd):
    root = new_run_folder(spark, "publish")
    src = read_source(spark, odd)
    first = {r["table_name"]: r["row_count"] for r in etl.publish(spark, src, root, "v0001").collect()}
    assert set(first) == set(star_store.STAR_TABLES)
    # A broken source: every product vanishes, so the fact is empty and validation fails.
    broken = dict(src, products=src["products"].where(F.lit(False)))
    after_fail = etl.publish(spark, broken, root, "v0002").collect()
    assert {r["version"] for r in after_fail} == {"v0001"}
    again = etl.publish(spark, src, root, "v0001").collect()
    assert {r["table_name"]: r["row_count"] for r in again} == first
    visible = etl.read_published(spark, root)
    assert visible["fact_orders"].count() == first["fact_orders"]


def test_reprocess_is_idempotent_and_keeps_other_years(spark, odd):
    src = read_source(spark, odd)
    root = new_run_folder(spark, "reprocess")
    etl.run_etl(spark, src, root, partition_by_year=True)
    before = {r["order_year"]: (r["row_count"], r["total_sales"]) for r in etl.year_totals(spark.read.parquet(f"{root}/fact_orders")).collect()}
    once = {r["order_year"]: (r["row_count"], r["total_sales"]) for r in etl.reprocess(spark, src, root, [2004], "reprocess_test").collect()}
    twice = {r["order_year"]: (r["row_count"], r["total_sales"]) for r in etl.reprocess(spark, src, root, [2004], "reprocess_test").collect()}
    assert once == before == twice
    # Orders of 2005 disappear from the source: only 2005 changes, and it is dropped.
    no_2005 = dict(src, orderheaders=src["orderheaders"].where(F.year("orderDate") != 2005))
    after = {r["order_year"]: (r["row_count"], r["total_sales"]) for r in etl.reprocess(spark, no_2005, root, [2005], "reprocess_test").collect()}
    assert 2005 not in after
    assert {y: v for y, v in before.items() if y != 2005} == after


def test_orphan_check_sees_injected_faults(spark, odd):
    src = read_source(spark, odd)
    lines = src["orderdetails"]
    # Made-up faulty rows for the test: an order line of an unknown order and product.
    bad = spark.createDataFrame([(999999999, "S00_FAKE", 1, None, 1)], lines.schema)
    faulty = dict(src, orderdetails=lines.unionByName(bad))
    clean = {r["subject"]: r["observed"] for r in quality.check_foreign_keys(src).where(F.col("table_name") == "orderdetails").collect()}
    dirty = {r["subject"]: r["observed"] for r in quality.check_foreign_keys(faulty).where(F.col("table_name") == "orderdetails").collect()}
    for subject in clean:
        assert dirty[subject] == clean[subject] + 1
    gate = quality.gate(quality.check_foreign_keys(faulty)).first()
    assert gate["exit_code"] == 1


def test_sql_parameterized_equals_dashboard(spark, odd):
    a = queries.sql_parameterized(spark, odd).collect()
    b = queries.dashboard_top_products(spark, odd).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_no_python_udf_or_cartesian_product_in_headline_plans(spark, sf0001):
    for name in ("top_countries", "sales_detail", "dashboard_top_products", "product_pairs", "dq_business_rules"):
        plan = getattr(queries, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_fact_rows_equal_distinct_valid_lines(spark, odd):
    src = read_source(spark, odd)
    classified = star.classify_lines(src["orderdetails"], src["orderheaders"], src["customers"], src["products"])
    fact = star.fact_from_classified(classified)
    rejected = star.quarantine_from_classified(classified)
    assert fact.count() + rejected.count() == src["orderdetails"].distinct().count()
    assert dt.date(2003, 1, 1) <= dt.datetime.strptime(str(fact.agg(F.min("order_date_key")).first()[0]), "%Y%m%d").date()


def test_a_table_that_cannot_be_opened_is_not_present(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "Offices.parquet"))
    (tmp_path / "products.parquet").write_bytes(b"made up for the test: no Parquet file")
    (tmp_path / "payments.parquet").mkdir()
    found = queries.dq_expected_tables(spark, str(tmp_path)).filter("passed").collect()
    assert [r["table_name"] for r in found] == ["offices"]


def test_a_batch_is_computed_once_for_all_its_checks(spark):
    calls = spark.sparkContext.accumulator(0)

    def seen(code):
        calls.add(1)
        return code

    lines = spark.range(20).select(F.col("id").alias("orderNumber"), F.lit("P").alias("productCode"), F.lit(1).alias("quantityOrdered"), F.lit(2).alias("priceEach"))
    batch = lines.withColumn("productCode", F.udf(seen, "string").asNondeterministic()("productCode"))
    report = quality.check_increment(batch, lines.where("orderNumber < 5"), lines.where("orderNumber < 15"), lines.select("productCode"))
    assert {r["subject"]: r["observed"] for r in report.collect()} == {
        "quantity_positive": 0, "price_positive": 0, "orderNumber": 5, "productCode": 0, "orderNumber,productCode": 5,
    }
    assert calls.value == 20
