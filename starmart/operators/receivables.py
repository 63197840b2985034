"""Who paid for what: payments matched to orders, and open balances by age.

Payments name no order, so a customer's money covers its orders from the
oldest on. Both are running totals of one customer, and an order is settled
on the day whose range of paid money its own running total falls into.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import to_total, zero_total
from starmart.operators.customers import payment_check_dedup
from starmart.operators.orders import order_totals

#: Orders of one customer that are matched to payments in one group, on average.
ORDERS_PER_STEP = 64


def running_dues(fact: DataFrame) -> DataFrame:
    """Every order with its value and ``due``, the value of the customer's orders up to and including it.

    The total of earlier days is added to a running total within the day, so a
    customer's orders are never sorted in one task. Days are few however many
    orders there are. ``steps`` and ``step`` divide the customer's dues into
    ranges that hold a bounded number of orders on average.
    """
    orders = order_totals(fact).select("order_id", "customer_id", "order_date", "order_value")
    customer = Window.partitionBy("customer_id")
    earlier = customer.orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    days = orders.groupBy("customer_id", "order_date").agg(F.sum("order_value").alias("value"), F.count("*").alias("n"))
    days = days.select(
        "customer_id", "order_date", F.coalesce(F.sum("value").over(earlier), zero_total()).alias("before"),
        F.ceil(F.sum("n").over(customer) / ORDERS_PER_STEP).cast("int").alias("steps"), F.sum("value").over(customer).alias("owed"),
    ).withColumn("step", F.greatest(F.col("owed").cast("double") / F.col("steps"), F.lit(0.01)))
    so_far = Window.partitionBy("customer_id", "order_date").orderBy("order_id").rowsBetween(Window.unboundedPreceding, 0)
    in_day = orders.withColumn("in_day", F.sum("order_value").over(so_far))
    return in_day.join(days, ["customer_id", "order_date"]).select(
        "order_id", "customer_id", "order_date", to_total("order_value").alias("order_value"),
        to_total(F.col("before") + F.col("in_day")).alias("due"), "steps", "step",
    )


def paid_ranges(payments: DataFrame) -> DataFrame:
    """The days on which a customer's paid total rose above all earlier ones, each with the range it added.

    ``above`` is the highest total before (NULL on the first day) and ``up_to``
    the new one; an amount in between was first paid in full on that day. A
    refund lowers the total, so days can pass before a new high. ``money`` is
    the customer's total over all payments.
    """
    customer = Window.partitionBy("customer_id")
    by_day = payment_check_dedup(payments).groupBy(F.col("customerNumber").alias("customer_id"), F.col("paymentDate").alias("day")).agg(F.sum("amount").alias("amount"))
    totals = by_day.withColumn("up_to", to_total(F.sum("amount").over(customer.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))))
    highest = F.max("up_to").over(customer.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    ranges = totals.withColumns({"above": highest, "money": to_total(F.sum("amount").over(customer))})
    return ranges.where("above IS NULL OR up_to > above").select("customer_id", "day", "above", "up_to", "money")


def order_payment_matching(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """What is paid and still open of every order, and the day on which its customer had paid for it.

    Running totals meet within steps of one customer's dues, so that a customer
    with very many orders is matched in many tasks and each order is compared
    with a few payments.
    """
    dues, ranges = running_dues(fact), paid_ranges(payments)

    def step_of(amount: str) -> Column:
        steps = F.floor(F.coalesce(F.col(amount), zero_total()).cast("double") / F.col("step"))
        return F.greatest(F.least(steps, F.col("steps").cast("long")), F.lit(0).cast("long"))

    plan = dues.groupBy("customer_id").agg(F.first("steps").alias("steps"), F.first("step").alias("step"))
    spread = ranges.join(plan, "customer_id").withColumn("at", F.explode(F.sequence(step_of("above"), step_of("up_to"))))
    spread = spread.select(F.col("customer_id").alias("payer"), F.col("at").alias("paid_at"), "day", "above", "up_to")
    money = ranges.groupBy("customer_id").agg(F.first("money").alias("money"))

    met = (F.col("customer_id") == F.col("payer")) & (F.col("at") == F.col("paid_at"))
    met &= (F.col("above").isNull() | (F.col("due") > F.col("above"))) & (F.col("due") <= F.col("up_to"))
    matched = dues.withColumn("at", step_of("due")).join(spread, met, "left").join(money, "customer_id", "left")
    left_over = F.coalesce("money", zero_total()) - (F.col("due") - F.col("order_value"))
    paid = to_total(F.least(F.greatest(left_over, zero_total()), F.col("order_value")))
    return matched.withColumn("paid", paid).withColumn("open_amount", to_total(F.col("order_value") - F.col("paid"))).select(
        "order_id", "customer_id", "order_date", "order_value", "due", "paid", "open_amount",
        F.when(F.col("open_amount") <= 0, F.col("day")).alias("settled_on"),
    )


def payment_aging(balance: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Open balances by the days since the customer last paid; refunds are no payments."""
    paid = payment_check_dedup(payments).where("amount > 0")
    last = paid.groupBy(F.col("customerNumber").alias("customer_id")).agg(F.max("paymentDate").alias("last_payment_date"))
    days = F.greatest(F.datediff(F.lit(as_of), "last_payment_date"), F.lit(0))
    age = F.col("days_since")
    bucket = F.when(age.isNull(), "never").when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90").otherwise("over 90")
    open_balances = balance.where("balance > 0").select("customer_id", "balance").join(last, "customer_id", "left")
    # greatest() skips NULL, so a customer without a payment is set apart first.
    since = F.when(F.col("last_payment_date").isNotNull(), days)
    return open_balances.withColumn("days_since", since).withColumn("bucket", bucket)
