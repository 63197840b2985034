"""Approximate and learned queries against brute-force answers and held-out accuracy."""

from pyspark.sql import functions as F

from starmart.operators import approx
from starmart.operators.orders import order_totals
from starmart.plans import queries


def test_distinct_customers_within_bound(spark, sf001):
    got = {r["country"]: r["approx_customers"] for r in queries.approx_distinct_customers_by_country(spark, sf001).collect()}
    lines = queries.star_join(spark, sf001)
    exact = {r["country"]: r["n"] for r in lines.groupBy("country").agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for country, n in exact.items():
        if n < 100:
            assert got[country] == n, country
        else:
            assert abs(got[country] - n) <= 0.05 * n, country


def test_quantiles_rank_error(spark, sf001):
    result = queries.approx_order_value_quantiles(spark, sf001).collect()
    star = queries._star(spark, sf001)
    orders = order_totals(star["fact_orders"]).join(star["dim_countries"].select("country_key", "territory"), "country_key")
    values = {}
    for r in orders.select("territory", "order_value").collect():
        values.setdefault(r["territory"], []).append(r["order_value"])
    for r in result:
        vs = values[r["territory"]]
        n = len(vs)
        assert r["order_count"] == n
        at_most = sum(1 for v in vs if v <= r["value"])
        below = sum(1 for v in vs if v < r["value"])
        assert at_most >= (r["q"] - 0.01) * n and below <= (r["q"] + 0.01) * n
        assert r["value"] in vs


def test_heavy_hitters_contain_every_hot_product(spark, sf001):
    fact = queries._star(spark, sf001)["fact_orders"]
    n = fact.count()
    got = {r["product_id"] for r in approx.heavy_hitter_products(fact, 0.01).collect()}
    counts = {r["product_id"]: r["count"] for r in fact.groupBy("product_id").count().collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= got
    assert all(counts[p] >= 0.005 * n for p in got)
