"""Loads that change stored tables together, exact casts, dump text written and read back, and payments matched to orders."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators import conform, receivables, star
from starmart.plans import late_data, queries
from starmart.sources.dump import DumpFormatError, read_dump, write_dump
from starmart.sources.raw import read_source


def copies(df):
    """Each distinct row with its number of copies."""
    return sorted(map(tuple, df.groupBy(*df.columns).count().collect()), key=str)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "tables")


# Made-up customers, payments and dump text for the test.
CUSTOMERS = [(1, "Live", "USA"), (1, "Live", "USA"), (2, "No payments", " usa ")]
PAYMENTS = [(1, "AB1", dt.date(2004, 1, 5), "10.00"), (1, " ab1", dt.date(2004, 1, 6), "10.00")]
DUMP = [
    "insert into `customers`(`customerNumber`,`customerName`,`country`) values", "(2,'Known already','Chile'),", "(9,'Archived','Usa');",
    "insert into `payments`(`customerNumber`,`checkNumber`,`paymentDate`,`amount`) values", "(9,'CD1','2003-02-01','5.50'),", "(9,'CD2','2003-03-01','-1.00'),",
    "(7,'XX1','2003-03-01','3.00'),", "(9,'CD1','2003-02-01','5.50');",
]


def dump_table(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, 1)), "line_no bigint, line string")


def live_tables(spark, root):
    customers = spark.createDataFrame(CUSTOMERS, "customerNumber bigint, customerName string, country string")
    known = read_dump(dump_table(spark, DUMP), "customers").limit(0)
    payments = spark.createDataFrame(PAYMENTS, "customerNumber bigint, checkNumber string, paymentDate date, amount string")
    late_data.store_live_tables(
        spark, root, known.unionByName(customers, allowMissingColumns=True), payments.withColumn("amount", F.col("amount").cast("decimal(10,2)"))
    )


def test_casts_never_round(spark):
    texts = ["12.30", " 12.3\t", "12.345", "12.3400", ".5", "1e2", "12,3", "", "-0.10", "99999999.99", "100000000.00", "+7"]
    row = spark.createDataFrame([(t,) for t in texts], "t string")
    kinds = {"money": "decimal(10,2)", "short": "smallint"}
    got = row.select("t", *[conform.exact_cast(F.col("t"), spark.createDataFrame([], f"x {k}").schema[0].dataType).alias(n) for n, k in kinds.items()])
    money = {r.t: None if r.money is None else str(r.money) for r in got.collect()}
    assert money == {
        "12.30": "12.30", " 12.3\t": "12.30", "12.345": None, "12.3400": "12.34", ".5": "0.50", "1e2": None, "12,3": None, "": None,
        "-0.10": "-0.10", "99999999.99": "99999999.99", "100000000.00": None, "+7": "7.00",
    }
    numbers = spark.createDataFrame([("7",), ("7.00",), ("7.5",), ("40000",), (None,)], "t string")
    short = conform.exact_cast(F.col("t"), spark.createDataFrame([], "x smallint").schema[0].dataType)
    assert [r[0] for r in numbers.select(short).collect()] == [7, 7, None, None, None]
    dates = spark.createDataFrame([("2004-02-29",), ("2005-02-29",), ("2004-2-9",), ("29/02/2004",)], "t string")
    assert [r[0] for r in dates.select(conform.exact_cast(F.col("t"), spark.createDataFrame([], "x date").schema[0].dataType)).collect()] == [dt.date(2004, 2, 29), None, None, None]


def test_extract_sets_failing_rows_aside(spark, root):
    rows = [("5", "AB1", "2004-01-01", "1.00"), ("5", None, "01.01.2004", "x"), ("5", None, "01.01.2004", "x"), (None, "C", None, "2.5")]
    raw = spark.createDataFrame(rows, "customerNumber string, checkNumber string, paymentDate string, amount string")
    report = {r.subject: (r.observed, r.passed) for r in conform.load_extract(spark, {"payments": raw}, root).collect()}
    assert report == {"customerNumber": (0, True), "paymentDate": (2, False), "amount": (2, False)}
    assert copies(spark.read.parquet(f"{root}/payments").select("customerNumber", "amount")) == sorted(
        [(5, decimal.Decimal("1.00"), 1), (None, decimal.Decimal("2.50"), 1)], key=str
    )
    aside = spark.read.parquet(f"{root}/payments_rejected").collect()
    assert [tuple(r) for r in aside] == [("5", None, "01.01.2004", "x", ["paymentDate", "amount"])] * 2


def test_dump_text_keeps_every_value(spark, root):
    odd_texts = ["plain", "", "NULL", None, "a'b\\'c", '"', "x\r\ny z\u0085", "\\n", "\\", "  é (1,2); ", "\0", "tab\t", "ends in \\"]
    customers = read_dump(dump_table(spark, DUMP), "customers").limit(0)
    made = spark.createDataFrame([(k, t, t) for k, t in enumerate(odd_texts * 2)], "customerNumber bigint, customerName string, country string")
    customers = customers.unionByName(made, allowMissingColumns=True).repartition(5)
    text = write_dump(spark, {"customers": customers}, root)
    assert sorted(r.line_no for r in text.collect()) == list(range(1, 2 * len(odd_texts) + 2))
    assert copies(read_dump(text, "customers")) == copies(customers)


def test_dump_round_trip_of_whole_tables(spark, odd):
    src, back = read_source(spark, odd), queries.dump_roundtrip(spark, odd).cache()
    for table in ("customers", "payments"):
        assert copies(back.where(F.col("table_name") == table).select(*src[table].columns)) == copies(src[table])


@pytest.mark.parametrize("lines", [
    [DUMP[3], "ROW(9,'CD1','2003-02-01','5.50');"], [DUMP[3]], [*DUMP, "LOAD DATA INFILE 'x' INTO TABLE payments;"], [DUMP[3], "", *DUMP[4:]],
])
def test_unknown_dump_layouts_fail(spark, lines):
    with pytest.raises(DumpFormatError):
        read_dump(dump_table(spark, lines), "payments")


def test_orders_of_one_customer_are_matched_in_many_groups(spark, monkeypatch):
    """A customer with many orders, a refund and money that covers only part of them."""
    fact = spark.range(500).select(
        F.col("id").alias("order_id"), F.lit(1).cast("long").alias("customer_id"), (F.lit(20040100) + 1 + F.col("id") % 28).cast("int").alias("order_date_key"),
        F.lit(0).cast("long").alias("country_key"), F.lit(1).alias("quantity_ordered"), F.expr("cast(1 + id % 7 as decimal(21,2))").alias("sales_amount"),
    )
    days = [(1, f"C{k}", dt.date(2004, 2, 1) + dt.timedelta(k), decimal.Decimal(amount)) for k, amount in enumerate([300, 200, -150, 100, 400, 0.5])]
    payments = spark.createDataFrame(days, "customerNumber bigint, checkNumber string, paymentDate date, amount decimal(10,2)")
    monkeypatch.setattr(receivables, "ORDERS_PER_STEP", 10)
    got = receivables.order_payment_matching(fact, payments).collect()
    due, totals = decimal.Decimal(0), [sum(d[3] for d in days[: k + 1]) for k in range(len(days))]
    assert len(got) == 500
    for row in sorted(got, key=lambda r: (r.order_date, r.order_id)):
        due += row.order_value
        paid = min(max(totals[-1] - (due - row.order_value), 0), row.order_value)
        settled = next((d[2] for d, total in zip(days, totals) if total >= due), None) if paid == row.order_value else None
        assert (row.due, row.paid, row.open_amount, row.settled_on) == (due, paid, row.order_value - paid, settled)
    assert receivables.running_dues(fact).first()["steps"] == 50
