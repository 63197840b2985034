"""Order-level views: the status merge and the order, customer and date aggregates of the fact.

The fact is first reduced to one row per order (each order has one
customer, one date and one country), and every per-customer or per-period
figure is summed from those rows, so distinct counts never need a global
distinct over order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.contracts import ORDER_STATUSES
from starmart.functions.columns import strip, to_total
from starmart.operators.star import unique_orders


def key_date(c: str = "order_date_key"):
    """The date of a yyyyMMdd key."""
    return F.to_date(F.col(c).cast("string"), "yyyyMMdd")


def order_totals(fact: DataFrame) -> DataFrame:
    """One row per order: customer, date, country key, line count and value."""
    return fact.groupBy("order_id", "customer_id", "order_date_key", "country_key").agg(
        F.sum("sales_amount").alias("order_value"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity_ordered").alias("units"),
    ).withColumn("order_date", key_date())


def customer_totals(fact: DataFrame) -> DataFrame:
    """One row per buying customer: orders, sales and first and last order date."""
    return order_totals(fact).groupBy("customer_id", "country_key").agg(
        F.count(F.lit(1)).alias("order_count"),
        to_total(F.sum("order_value")).alias("total_sales"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def canonical_status(c) -> F.Column:
    """Trimmed status, written in its canonical spelling when it is one ignoring case."""
    s = strip(c)
    out = s
    for name in reversed(ORDER_STATUSES):
        out = F.when(F.lower(s) == name.lower(), F.lit(name)).otherwise(out)
    return out


def order_status_merge(orderheaders: DataFrame, order_changes: DataFrame) -> DataFrame:
    """Each order's current status and ship date after applying its latest change event.

    The latest event per order (greatest changed_at, then change_id) is found
    with a partial ``max`` of a struct, so repeated events and late arrivals
    need no sort and no separate deduplication.
    """
    latest = order_changes.groupBy("orderNumber").agg(
        F.max(F.struct("changed_at", "change_id", "status", "shippedDate")).alias("e")
    )
    hdr = unique_orders(orderheaders).select("orderNumber", "orderDate", "customerNumber", "status", "shippedDate")
    return hdr.join(latest, "orderNumber", "left").select(
        "orderNumber",
        "orderDate",
        "customerNumber",
        canonical_status(F.coalesce(F.col("e.status"), F.col("status"))).alias("status"),
        F.coalesce(F.col("e.shippedDate"), F.col("shippedDate")).alias("shippedDate"),
        F.col("e.change_id").alias("last_change_id"),
    )


def status_changes_by_day(orderheaders: DataFrame, order_changes: DataFrame) -> DataFrame:
    """Orders that moved from one status to another, per day.

    An order's events follow one another by ``changed_at``, then
    ``change_id``; the first one starts from the status in the order header.
    Events that repeat the status before them are no change.
    """
    headers = unique_orders(orderheaders).select("orderNumber", F.col("status").alias("first_status"))
    events = order_changes.select("orderNumber", "change_id", "changed_at", "status").dropDuplicates()
    in_order = Window.partitionBy("orderNumber").orderBy("changed_at", "change_id")
    before = F.when(F.row_number().over(in_order) == 1, F.col("first_status")).otherwise(F.lag("status").over(in_order))
    moves = events.join(headers, "orderNumber").select(
        "orderNumber",
        F.to_date("changed_at").alias("day"),
        canonical_status(before).alias("from_status"),
        canonical_status(F.col("status")).alias("to_status"),
    )
    changed = moves.where(~F.col("from_status").eqNullSafe(F.col("to_status"))).dropDuplicates()
    return changed.groupBy("day", "from_status", "to_status").agg(F.count(F.lit(1)).alias("orders"))


def _month(day: str) -> F.Column:
    return F.trunc(F.to_date(day), "month")


def month_end_status(orderheaders: DataFrame, order_changes: DataFrame) -> DataFrame:
    """Orders per status at every month end: as known that day, and as known today.

    Late events make the two differ. An order only adds a row where its status
    changes from one month end to the next, and running totals of these changes
    give the counts, so orders are never repeated for every month.
    """
    orders = unique_orders(orderheaders).select("orderNumber", _month("orderDate").alias("ordered"), "status")
    last_month = orders.agg(F.max("ordered")).first()[0]
    # The order header's status counts as known from the start; events follow by time, then id.
    header = F.struct(F.lit(None).cast("timestamp").alias("changed_at"), F.lit(None).cast("bigint").alias("change_id"), "status")
    first = orders.select("orderNumber", F.col("ordered").alias("now_from"), F.col("ordered").alias("then_from"), header.alias("state"))
    event = F.struct(F.col("changed_at").cast("timestamp").alias("changed_at"), F.col("change_id").cast("bigint").alias("change_id"), "status")
    events = order_changes.join(orders.select("orderNumber", "ordered"), "orderNumber").select(
        "orderNumber", F.greatest(_month("changed_at"), "ordered").alias("now_from"),
        F.greatest(_month("changed_at"), _month("received_at"), "ordered").alias("then_from"), event.alias("state"),
    )
    views = F.explode(F.array(
        F.struct(F.lit("then").alias("view"), F.col("then_from").alias("month")), F.struct(F.lit("now").alias("view"), F.col("now_from").alias("month")),
    ))
    states = first.unionByName(events).select("orderNumber", "state", views.alias("v")).groupBy("orderNumber", "v.view", "v.month").agg(F.max("state").alias("state"))

    so_far = Window.partitionBy("orderNumber", "view").orderBy("month")
    moves = states.where(F.col("month") <= F.lit(last_month)).select(
        "view", "month",
        canonical_status(F.max("state").over(so_far.rowsBetween(Window.unboundedPreceding, 0))["status"]).alias("to"),
        canonical_status(F.max("state").over(so_far.rowsBetween(Window.unboundedPreceding, -1))["status"]).alias("from"),
    ).where(~F.col("to").eqNullSafe(F.col("from")))
    steps = F.explode(F.array(F.struct(F.col("to").alias("status"), F.lit(1).alias("n")), F.struct(F.col("from").alias("status"), F.lit(-1).alias("n"))))
    changes = moves.select("view", "month", steps.alias("s")).where("s.status IS NOT NULL").groupBy("month", "s.status").agg(
        F.sum(F.when(F.col("view") == "then", F.col("s.n")).otherwise(0)).alias("then"), F.sum(F.when(F.col("view") == "now", F.col("s.n")).otherwise(0)).alias("now")
    )
    by_month = Window.partitionBy("status").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(last_month))
    totals = changes.select(
        "status", F.sum("then").over(by_month).alias("known_then"), F.sum("now").over(by_month).alias("known_now"),
        F.sequence("month", until, F.expr("INTERVAL 1 MONTH")).alias("months"),
    )
    return totals.where("known_then > 0 OR known_now > 0").select(F.explode("months").alias("month"), "status", "known_then", "known_now").select(
        F.last_day("month").alias("month_end"), "status", "known_then", "known_now"
    )


def publish_merged(spark, merged: DataFrame, path: str) -> DataFrame:
    """Write the merged orders to ``path``, replacing what is there, and read them back.

    The input is computed from the raw tables, never from ``path``, so a
    rerun with the same inputs writes the same rows.
    """
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _with_required(merged: DataFrame, orderheaders: DataFrame) -> DataFrame:
    req = unique_orders(orderheaders).select("orderNumber", "requiredDate")
    return merged.join(req, "orderNumber", "left")


def late_shipments_by_month(merged: DataFrame, orderheaders: DataFrame) -> DataFrame:
    """Per order month: orders, shipped orders, late ones and the late share."""
    m = _with_required(merged, orderheaders)
    shipped = F.col("shippedDate").isNotNull()
    late = shipped & (F.col("shippedDate") > F.col("requiredDate"))
    return (
        m.groupBy(F.trunc("orderDate", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(shipped).alias("shipped"),
            F.count_if(late).alias("late"),
        )
        .withColumn("late_share", F.when(F.col("shipped") > 0, F.col("late") / F.col("shipped")))
    )


def fulfillment_days_by_territory(
    merged: DataFrame, orderheaders: DataFrame, customers: DataFrame, countries: DataFrame
) -> DataFrame:
    """Per territory: shipped orders, mean and longest days to ship, and late ones."""
    from starmart.functions.columns import country_key
    from starmart.operators.star import unique_customers

    m = _with_required(merged, orderheaders).where(
        F.col("shippedDate").isNotNull() & (F.col("shippedDate") >= F.col("orderDate"))
    )
    cust = unique_customers(customers).select("customerNumber", country_key("country").alias("country_key"))
    days = F.datediff("shippedDate", "orderDate")
    return (
        m.join(cust, "customerNumber")
        .join(countries.select("country_key", "territory"), "country_key")
        .groupBy("territory")
        .agg(
            F.count(F.lit(1)).alias("shipped_orders"),
            F.avg(days).cast("double").alias("avg_days"),
            F.max(days).cast("int").alias("max_days"),
            F.count_if(F.col("shippedDate") > F.col("requiredDate")).alias("late_orders"),
        )
    )


def order_status_summary(merged: DataFrame, fact: DataFrame) -> DataFrame:
    """Per current status: orders, their share of all orders and their sales."""
    per_order = fact.groupBy("order_id").agg(F.sum("sales_amount").alias("v"))
    by_status = (
        merged.join(per_order, merged["orderNumber"] == per_order["order_id"], "left")
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("order_count"), to_total(F.coalesce(F.sum("v"), F.lit(0))).alias("total_sales"))
    )
    # One row per status value: the total over them is a small, bounded window.
    from pyspark.sql import Window

    return by_status.select(
        "status",
        "order_count",
        (F.col("order_count") / F.sum("order_count").over(Window.partitionBy())).cast("double").alias("share"),
        "total_sales",
    )


def order_size_distribution(fact: DataFrame, width: str = "1000.00") -> DataFrame:
    """Histogram of order values in buckets of ``width``."""
    w = F.lit(width).cast("decimal(12,2)")
    start = (F.floor(F.col("order_value") / w) * w).cast("decimal(38,2)")
    return (
        order_totals(fact)
        .groupBy(start.alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("order_count"), to_total(F.sum("order_value")).alias("total_value"))
    )
