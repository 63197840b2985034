"""Customer versions, differences between star versions, firms under several names, stock for open orders, and month-end status."""

import datetime as dt
import decimal
import random

import pytest

from starmart.operators import accounts, orders, stock

MONEY = decimal.Decimal


def one_edit_apart(a, b):
    """Whether two texts are equal or one inserted, deleted or replaced character apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_firms_match_comparing_all_names(spark):
    random.seed(5)
    # Made-up names over few letters, so that many are one character apart.
    names = ["".join(random.choice("abé") for _ in range(random.randint(0, 6))) for _ in range(150)]
    rows = [(i, random.choice(["USA", " usa ", None, ""]), random.choice(["Lyon", "LYON "]), random.choice([n, n.upper() + " "])) for i, n in enumerate(names)]
    rows += [(500, "USA", "Lyon", "Quite Another Firm"), (501, "USA", "Nice", "Quite Another Firm"), (501, "USA", "Nice", "Quite Another Firm")]
    schema = "customerNumber bigint, country string, city string, customerName string"
    got = dict(map(tuple, accounts.master_accounts(spark.createDataFrame(rows, schema)).collect()))

    texts = {r[0]: ((r[1] or "").strip().lower(), r[2].strip().lower(), r[3].strip().lower()) for r in rows}
    want = {}
    for start in sorted(texts):
        reached = [] if start in want else [start]
        while reached:
            here = reached.pop()
            want[here] = start
            reached += [n for n in texts if n not in want and texts[n][:2] == texts[here][:2] and one_edit_apart(texts[n][2], texts[here][2])]
    assert got == want and len(set(want.values())) > 3


def test_sales_of_a_firm_are_those_of_all_members(spark):
    members = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "customer_id bigint, master_id bigint")
    fact = spark.createDataFrame([(1, MONEY("2.50")), (2, MONEY("1.00")), (2, MONEY("1.00"))], "customer_id bigint, sales_amount decimal(21,2)")
    assert sorted(map(tuple, accounts.firm_sales(members, fact).collect())) == [(1, 1, 2, MONEY("4.50")), (2, 1, 2, MONEY("4.50")), (3, 3, 1, MONEY("0.00"))]


def test_stock_goes_to_the_oldest_orders(spark):
    day = dt.date(2005, 1, 1), dt.date(2005, 1, 2)
    demand = [(1, "A", day[1], 5), (2, "A", day[0], 4), (3, "A", day[0], 3), (3, "B", day[0], 1), (4, "C", day[0], 2)]
    products = spark.createDataFrame([("A", 8), ("B", 1), ("C", -3)], "productCode string, quantityInStock int")
    got = stock.allocate(spark.createDataFrame(demand, "order_id bigint, product_id string, order_date date, wanted bigint"), products)
    assert sorted(map(tuple, got.collect())) == [
        (1, "A", day[1], 5, 1, 4, False), (2, "A", day[0], 4, 4, 0, True), (3, "A", day[0], 3, 3, 0, True), (3, "B", day[0], 1, 1, 0, True),
        (4, "C", day[0], 2, 0, 2, False),
    ]


def test_late_events_change_only_what_is_known_now(spark):
    headers = spark.createDataFrame(
        [(1, dt.date(2005, 1, 10), "In Process"), (1, dt.date(2005, 1, 10), "In Process"), (2, dt.date(2005, 3, 1), " on hold")],
        "orderNumber bigint, orderDate date, status string",
    )
    moment = dt.datetime
    events = [
        (1, 1, moment(2005, 1, 31, 23, 59), moment(2005, 3, 1), "Shipped"), (2, 1, moment(2005, 3, 2), moment(2005, 3, 2), "Resolved"),
        (3, 1, moment(2005, 4, 1), moment(2005, 4, 1), "Cancelled"), (4, 9, moment(2005, 1, 1), moment(2005, 1, 1), "Shipped"),
    ]
    changes = spark.createDataFrame(events, "change_id bigint, orderNumber bigint, changed_at timestamp, received_at timestamp, status string")
    ends = dt.date(2005, 1, 31), dt.date(2005, 2, 28), dt.date(2005, 3, 31)
    assert sorted(map(tuple, orders.month_end_status(headers, changes).collect())) == [
        (ends[0], "In Process", 1, 0), (ends[0], "Shipped", 0, 1), (ends[1], "In Process", 1, 0), (ends[1], "Shipped", 0, 1),
        (ends[2], "On Hold", 1, 1), (ends[2], "Resolved", 1, 1),
    ]
    assert orders.month_end_status(headers.limit(0), changes).isEmpty()
