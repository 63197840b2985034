"""The stored sales summary against full builds, and reloads that read only the orders they need."""

import datetime as dt

from starmart.operators import star
from starmart.sources.raw import read_source


def test_lines_of_other_orders_are_dropped_in_their_scan(spark, odd):
    """With its size limits lowered to the test's tables, Spark filters lines by a Bloom filter of the chosen orders."""
    settings = {
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0", "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        some = star.only_orders(read_source(spark, odd), dt.date(2004, 1, 1), dt.date(2004, 12, 31))
        plan = some["orderdetails"]._jdf.queryExecution().optimizedPlan().toString()
        physical = some["orderdetails"]._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert "might_contain" in plan
    assert "GreaterThanOrEqual(orderDate,2004-01-01)" in physical
