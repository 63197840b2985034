"""Customers that are the same firm, registered more than once with a typing error in the name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import country_group, strip, to_total, zero_total
from starmart.operators.components import connected_components
from starmart.operators.star import by_room, unique_customers

PLACE = ["country", "city"]


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ids that connect all names of a place that differ in at most one character.

    ``names`` holds each distinct name of a place once. Names are listed under
    every text that leaves one character out. Two that share such a text with
    the same place left out differ by a replaced character, and a name equal to
    the text by an inserted one. Each name is linked to one member of such a
    group, never to all, and no name is compared with every other.
    """
    cut = F.explode(F.sequence(F.lit(0), F.length("name")))
    rest = F.expr("CASE WHEN cut = 0 THEN name ELSE concat(substring(name, 1, cut - 1), substring(name, cut + 1)) END")
    listed = names.withColumn("cut", cut).withColumn("rest", rest)
    same_rest = Window.partitionBy(*PLACE, "rest")
    linked = listed.select(
        "id", F.max(F.when(F.col("cut") == 0, F.col("id"))).over(same_rest).alias("shorter"),
        F.min("id").over(Window.partitionBy(*PLACE, "rest", "cut")).alias("replaced"),
    )
    return linked.select(F.col("id").alias("a"), F.explode(F.array("shorter", "replaced")).alias("b")).where("a <> b").distinct()


def master_accounts(customers: DataFrame) -> DataFrame:
    """Every customer with ``master_id``, the smallest customer number of its firm.

    Customers of one country and city belong together when their names are equal
    or differ in one character, directly or through others. White space around a
    text and upper or lower case don't matter.
    """
    known = unique_customers(customers).select(
        F.col("customerNumber").cast("bigint").alias("customer_id"), country_group("country").alias("country"),
        F.lower(strip("city")).alias("city"), F.lower(strip("customerName")).alias("name"),
    )
    names = known.groupBy(*PLACE, "name").agg(F.min("customer_id").alias("id"))
    firms = connected_components(similar_names(names)).select("id", F.col("component").alias("master_id"))
    masters = names.join(by_room(firms), "id", "left").select(*PLACE, "name", F.coalesce("master_id", "id").alias("master_id"))
    return by_room(known).join(masters, [*PLACE, "name"]).select("customer_id", "master_id")


def firm_sales(accounts: DataFrame, fact: DataFrame) -> DataFrame:
    """Every customer with its firm's number of customers and their total sales."""
    sales = fact.groupBy("customer_id").agg(F.sum("sales_amount").alias("sales"))
    firms = accounts.join(sales, "customer_id", "left").groupBy("master_id").agg(
        F.count(F.lit(1)).alias("members"), F.coalesce(to_total(F.sum("sales")), zero_total()).alias("firm_sales")
    )
    return accounts.join(firms, "master_id").select("customer_id", "master_id", "members", "firm_sales")
