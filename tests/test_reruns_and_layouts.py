"""Loads that run again, versions published in any naming, unknown dump layouts, deep trees and pruned scans."""

import pytest
from pyspark.sql import functions as F
from starmart.plans import etl, queries
from starmart.session import new_run_folder
from starmart.sources.dump import DumpFormatError, read_dump
from starmart.sources.raw import read_source
from tests.test_dump import HEADER_P, _lines


def test_last_published_version_is_visible_whatever_its_label(spark, odd):
    root, src = new_run_folder(spark, "publish"), read_source(spark, odd)
    etl.publish(spark, src, root, "v9")
    assert {r["version"] for r in etl.publish(spark, src, root, "v10").collect()} == {"v10"}


def test_loading_one_batch_again_adds_nothing(spark, odd):
    folder, src = new_run_folder(spark, "increment"), read_source(spark, odd)
    fact = etl.star.build_star(src)["fact_orders"].where("order_id % 10 > 0")
    fact.write.parquet(f"{folder}/fact")
    batch = src["orderdetails"].where("orderNumber % 10 = 0")
    # Made-up missing prices, which must meet themselves again in the quarantine.
    batch = batch.withColumn("priceEach", F.when(F.col("orderLineNumber") > 1, F.col("priceEach")))
    loads = []
    for _ in range(3):
        etl.load_increment(spark, batch, src, f"{folder}/fact", f"{folder}/quarantine").collect()
        loads.append((spark.read.parquet(f"{folder}/fact").count(), spark.read.parquet(f"{folder}/quarantine").count()))
    assert loads[0][1] > 0 and len(set(loads)) == 1


@pytest.mark.parametrize("statement", [
    "insert into `customers` values", "INSERT INTO `payments`(`customerNumber`) VALUES (1);", "replace into `payments`(`customerNumber`) values",
])
def test_unknown_statement_fails(spark, statement):
    lines = [HEADER_P, "(1,'AB123456789','2004-05-18','1.00');", statement]
    with pytest.raises(DumpFormatError):
        read_dump(_lines(spark, lines), "payments")


def test_line_separators_inside_text_survive(spark):
    lines = [HEADER_P, "(1,'A\u2028B\u0085C\\\u2028','2004-05-18','1.00');"]
    assert read_dump(_lines(spark, lines), "payments").first()["checkNumber"] == "A\u2028B\u0085C\u2028"


def test_date_range_reaches_the_scan_of_orders(spark, odd):
    plan = queries.filter_date_range(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(orderDate,2004-01-01)" in plan
