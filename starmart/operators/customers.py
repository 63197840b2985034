"""Customer analytics: rankings, summaries, reps and offices, balances, RFM, churn and cohorts.

All figures start from per-order and per-customer totals of the fact
(see ``orders``), so a customer holding a large share of orders is already
folded to one row before any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import zero_total, contact_name, strip, to_total
from starmart.operators.orders import customer_totals, order_totals
from starmart.operators.ranking import count_below
from starmart.operators.star import by_room, unique_customers



def top_customers(fact: DataFrame, dim_customers: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the highest sales, ties by customer_id."""
    order = [F.desc("total_sales"), F.asc("customer_id")]
    best = customer_totals(fact).orderBy(*order).limit(n)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.join(dim_customers.select("customer_id", "customer_name", "country"), "customer_id", "left").select(
        "rank", "customer_id", "customer_name", "country", "total_sales", F.col("order_count").cast("bigint")
    )


def customer_order_summary(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Orders, sales, first and last order date and mean order value per customer, buyers or not."""
    stats = customer_totals(fact).drop("country_key")
    return dim_customers.select("customer_id").join(stats, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.col("total_sales"), zero_total()).alias("total_sales"),
        "first_order_date",
        "last_order_date",
        F.when(F.col("order_count") > 0, F.col("total_sales").cast("double") / F.col("order_count")).alias(
            "avg_order_value"
        ),
    )


def _rep_customers(customers: DataFrame, employees: DataFrame) -> DataFrame:
    """Customers whose rep is a known employee, with the rep's office."""
    reps = employees.select(
        F.col("employeeNumber").alias("employee_number"),
        contact_name("firstName", "lastName").alias("rep_name"),
        F.col("officeCode").alias("office_code"),
    ).dropDuplicates(["employee_number"])
    cust = unique_customers(customers).select(
        F.col("customerNumber").alias("customer_id"), F.col("salesRepEmployeeNumber").alias("employee_number")
    )
    return cust.join(reps, "employee_number")


def sales_rep_performance(fact: DataFrame, customers: DataFrame, employees: DataFrame) -> DataFrame:
    """Customers, orders and sales handled by each rep that has customers."""
    stats = customer_totals(fact).select("customer_id", "order_count", "total_sales")
    return (
        _rep_customers(customers, employees)
        .join(stats, "customer_id", "left")
        .groupBy("employee_number", "rep_name", "office_code")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
            F.coalesce(to_total(F.sum("total_sales")), zero_total()).alias("total_sales"),
        )
    )


def office_sales(fact: DataFrame, customers: DataFrame, employees: DataFrame, offices: DataFrame) -> DataFrame:
    """Reps, customers and sales credited to each office through its reps."""
    per_rep = sales_rep_performance(fact, customers, employees)
    per_office = per_rep.groupBy("office_code").agg(
        F.count(F.lit(1)).alias("rep_count"),
        F.sum("customer_count").alias("customer_count"),
        to_total(F.sum("total_sales")).alias("total_sales"),
    )
    offs = offices.select(F.col("officeCode").alias("office_code"), "city", "country", "territory").dropDuplicates(
        ["office_code"]
    )
    return offs.join(per_office, "office_code", "left").select(
        "office_code",
        "city",
        "country",
        "territory",
        F.coalesce(F.col("rep_count"), F.lit(0)).cast("bigint").alias("rep_count"),
        F.coalesce(F.col("customer_count"), F.lit(0)).cast("bigint").alias("customer_count"),
        F.coalesce(F.col("total_sales"), zero_total()).alias("total_sales"),
    )


def payment_check_dedup(payments: DataFrame) -> DataFrame:
    """One row per customer and normalized cheque number: earliest date and its largest amount."""
    check = F.upper(strip("checkNumber"))
    return (
        payments.groupBy("customerNumber", check.alias("check_number"))
        .agg(
            F.min(F.struct(F.col("paymentDate").alias("d"), (-F.col("amount")).alias("neg"))).alias("first"),
            F.count_distinct("checkNumber").cast("int").alias("spellings"),
            F.count(F.lit(1)).alias("raw_rows"),
        )
        .select(
            "customerNumber",
            "check_number",
            F.col("first.d").alias("paymentDate"),
            (-F.col("first.neg")).cast("decimal(10,2)").alias("amount"),
            "spellings",
            "raw_rows",
        )
    )


def customer_balance(fact: DataFrame, dim_customers: DataFrame, payments: DataFrame) -> DataFrame:
    """What each customer ordered, paid and still owes."""
    ordered = customer_totals(fact).select("customer_id", F.col("total_sales").alias("ordered"))
    paid = (
        payment_check_dedup(payments)
        .groupBy(F.col("customerNumber").alias("customer_id"))
        .agg(to_total(F.sum("amount")).alias("paid"))
    )
    out = dim_customers.select("customer_id").join(ordered, "customer_id", "left").join(paid, "customer_id", "left")
    o = F.coalesce(F.col("ordered"), zero_total())
    p = F.coalesce(F.col("paid"), zero_total())
    return out.select("customer_id", o.alias("ordered"), p.alias("paid"), to_total(o - p).alias("balance"))


def credit_limit_exposure(balance: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose balance is strictly above a known credit limit."""
    limits = unique_customers(customers).select(
        F.col("customerNumber").alias("customer_id"), F.col("creditLimit").alias("credit_limit")
    ).where(F.col("credit_limit").isNotNull())
    return (
        balance.join(by_room(limits), "customer_id")
        .where(F.col("balance") > F.col("credit_limit"))
        .select("customer_id", "credit_limit", "balance", to_total(F.col("balance") - F.col("credit_limit")).alias("excess"))
    )


def customer_rfm_segments(fact: DataFrame, as_of: dt.date = dt.date(2006, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 for every buying customer.

    A score is 1 + floor(5 * w / n) where w counts customers strictly worse on
    that measure; w comes from an exact distributed rank, not a global window.
    """
    base = customer_totals(fact).select(
        "customer_id",
        F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("order_count").cast("bigint").alias("frequency"),
        F.col("total_sales").alias("monetary"),
    ).withColumn("neg_recency", -F.col("recency_days"))
    # One row per customer, read three times below: materialize it once in the
    # shared checkpoint folder instead of recomputing the fact for every rank.
    base = base.checkpoint()
    scored = count_below(base, "neg_recency", "w_r", total="n")
    scored = count_below(scored, "frequency", "w_f")
    scored = count_below(scored, "monetary", "w_m")

    def score(w: str):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(w) / F.col("n"))).cast("int")

    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("w_r").alias("r_score"),
        score("w_f").alias("f_score"),
        score("w_m").alias("m_score"),
    ).withColumn("segment", F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")]))


def churned_customers(fact: DataFrame, as_of: dt.date = dt.date(2006, 1, 1), days: int = 180) -> DataFrame:
    """Buying customers whose last order is more than ``days`` before ``as_of``."""
    since = F.datediff(F.lit(as_of), F.col("last_order_date"))
    return (
        customer_totals(fact)
        .where(since > days)
        .select(
            "customer_id",
            "last_order_date",
            since.cast("int").alias("days_since"),
            F.col("order_count").cast("bigint").alias("order_count"),
            "total_sales",
        )
    )


def new_customers_by_month(fact: DataFrame) -> DataFrame:
    """Customers whose first order falls in each month, with the running count.

    The running count is a window over months only, at most one row per
    calendar month, never over customers.
    """
    firsts = customer_totals(fact).groupBy(F.trunc("first_order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )
    to_date = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return firsts.withColumn("cumulative_customers", F.sum("new_customers").over(to_date).cast("bigint"))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort that orders again k months later."""
    active = order_totals(fact).select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    cohort = customer_totals(fact).select("customer_id", F.trunc("first_order_date", "month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (
        active.join(cohort, "customer_id")
        .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return offsets.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def days_between_orders(fact: DataFrame) -> DataFrame:
    """Per repeat customer: distinct order dates, mean gap and longest gap in days.

    The window runs per customer over its distinct order dates, which are
    bounded by the calendar, not by its number of orders.
    """
    dates = order_totals(fact).select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = dates.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    return (
        gaps.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_dates"),
            F.min("order_date").alias("d1"),
            F.max("order_date").alias("dk"),
            F.max("gap").cast("int").alias("max_gap_days"),
        )
        .where(F.col("order_dates") >= 2)
        .select(
            "customer_id",
            "order_dates",
            (F.datediff("dk", "d1") / (F.col("order_dates") - 1)).cast("double").alias("avg_gap_days"),
            "max_gap_days",
        )
    )
