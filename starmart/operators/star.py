"""Reshape the normalized order tables into one fact table and four dimensions.

Every function is lazy and declarative, so Catalyst prunes columns down to
the Parquet scans and chooses broadcast or sort-merge joins from sizes it
knows. Order lines, the largest input, are shuffled once by ``orderNumber``:
the duplicate removal and the join to the order headers share that
partitioning. Lines meet products, and orders their customer, by key and part
(``join_split``), so those of a best seller never gather in one task, and every aggregation combines
map-side before it shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import (
    UNKNOWN,
    clean_country,
    contact_name,
    country_group,
    country_key,
    date_key,
    date_parts,
    sales_amount,
    strip,
)

LINE_COLUMNS = ["orderNumber", "productCode", "quantityOrdered", "priceEach", "orderLineNumber"]

# Reasons an order line is kept out of the fact, in the order they are tested.
REJECT_REASONS = ("missing_order", "missing_customer", "missing_product", "bad_quantity", "missing_price")

#: Tasks that share the rows of one product or customer when they are joined to it.
PARENT_PARTS = 16

#: How many times more room customers may take in a join than in their files, where few countries pack well.
UNPACKED_CUSTOMERS = 16

CUSTOMER_TEXT = ["customerName", "contactFirstName", "contactLastName", "city", "country"]


def clean_text(customers: DataFrame, columns: list[str] = CUSTOMER_TEXT) -> DataFrame:
    """Customers with padded text columns stripped; every row kept, NULLs kept."""
    return customers.select("customerNumber", *[strip(c).alias(c) for c in columns])


def unique_customers(customers: DataFrame) -> DataFrame:
    """One row per customerNumber; repeated customer rows are identical copies."""
    return customers.dropDuplicates(["customerNumber"])


def unique_orders(orderheaders: DataFrame) -> DataFrame:
    """One row per orderNumber; repeated header rows are identical copies."""
    return orderheaders.dropDuplicates(["orderNumber"])


def customer_territory(customers: DataFrame, employees: DataFrame, offices: DataFrame) -> DataFrame:
    """Each customer followed to its rep's office territory; customers without a rep are kept."""
    reps = employees.select(
        F.col("employeeNumber").alias("sales_rep"), strip("officeCode").alias("office_code")
    ).dropDuplicates(["sales_rep"])
    offs = offices.select(strip("officeCode").alias("office_code"), F.col("territory")).dropDuplicates(
        ["office_code"]
    )
    cust = unique_customers(customers).select(
        F.col("customerNumber").alias("customer_id"),
        F.col("country").alias("raw_country"),
        F.col("salesRepEmployeeNumber").alias("sales_rep"),
    )
    return (
        cust.join(reps, "sales_rep", "left")
        .join(offs, "office_code", "left")
        .select(
            "customer_id",
            clean_country("raw_country").alias("country"),
            "sales_rep",
            "office_code",
            "territory",
            country_group("raw_country").alias("country_group"),
        )
    )


def dim_countries(customers: DataFrame, employees: DataFrame, offices: DataFrame) -> DataFrame:
    """One row per cleaned country with the territory most of its customers are served from.

    Ties between territories go to the smallest value; a country whose
    customers have no territory gets 'Unknown'. Keys come from a hash of the
    country, so they need no global numbering and never change.
    """
    return (
        customer_territory(customers, employees, offices)
        .groupBy("country_group")
        .agg(
            F.min("country").alias("country"),
            F.coalesce(F.mode("territory", deterministic=True), F.lit(UNKNOWN)).alias("territory"),
        )
        .select(country_key(F.col("country_group")).alias("country_key"), "country", "territory")
    )


def dim_customers(customers: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per customer with a stripped name, a joined contact name and its cleaned country."""
    cust = unique_customers(customers).select(
        F.col("customerNumber").alias("customer_id"),
        strip("customerName").alias("customer_name"),
        contact_name("contactFirstName", "contactLastName").alias("contact_name"),
        strip("city").alias("city"),
        country_key("country").alias("country_key"),
    )
    return cust.join(countries.select("country_key", "country"), "country_key", "left").select(
        "customer_id", "customer_name", "contact_name", "city", "country"
    )


def dim_products(products: DataFrame) -> DataFrame:
    """One row per product code with its name, stripped product line and vendor."""
    return products.select(
        F.col("productCode").alias("product_id"),
        F.col("productName").alias("product_name"),
        strip("productLine").alias("product_line"),
        F.col("productVendor").alias("product_vendor"),
    )


def dim_dates(orderheaders: DataFrame) -> DataFrame:
    """One row per order date, keyed yyyyMMdd, with its calendar parts."""
    dates = orderheaders.select(F.col("orderDate").alias("full_date")).where(F.col("full_date").isNotNull()).distinct()
    return dates.select(date_key("full_date").alias("date_key"), "full_date", *date_parts("full_date"))


def fits_every_task(table: DataFrame, unpacked: int = 1) -> bool:
    """Whether a table is small enough, by Spark's estimate and setting, to be sent whole to every task of a join.

    The estimate goes by the size of the table's files; ``unpacked`` says how many times larger the rows may be in memory.
    """
    limit = table.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() * unpacked <= limit


def by_room(table: DataFrame, unpacked: int = UNPACKED_CUSTOMERS) -> DataFrame:
    """A table with a row per customer or product, for a join with another such table.

    Spark may broadcast it only if its rows are few in memory too, not just
    small in files; otherwise both sides are shuffled and the driver holds neither.
    """
    return table if fits_every_task(table, unpacked) else table.hint("merge")


def join_split(rows: DataFrame, parents: DataFrame, key: str, order: str, how: str = "inner", unpacked: int = 1) -> DataFrame:
    """Join orders or their lines to parents by ``key``, with the rows of one parent split by order.

    Parents that fit every task are broadcast as they are, and no row moves.
    More parents are repeated once per part, so that the rows of a best seller
    or a large customer are shuffled to ``PARENT_PARTS`` tasks instead of one,
    and no later step can mistake that layout for one by the key alone. These
    copies are never broadcast: they would fill the driver's memory.
    """
    if fits_every_task(parents, unpacked):
        return rows.join(parents, key, how)
    part = F.pmod(F.xxhash64(order), F.lit(PARENT_PARTS)).cast("int")
    repeated = parents.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(PARENT_PARTS - 1))))
    return rows.withColumn("__part", part).join(repeated.hint("merge"), [key, "__part"], how).drop("__part")


def only_orders(src: dict[str, DataFrame], start: dt.date, end: dt.date) -> dict[str, DataFrame]:
    """The tables with only the orders dated from ``start`` to ``end``, both included, and their lines.

    The dates reach the scan of the headers. Lines are reduced to these orders
    before anything else happens to them; where the table is large, Spark does
    so with a Bloom filter inside its scan, before lines are shuffled.
    """
    headers = src["orderheaders"].where(F.col("orderDate").between(F.lit(start), F.lit(end)))
    return src | {"orderheaders": headers, "orderdetails": src["orderdetails"].join(headers.select("orderNumber"), "orderNumber", "left_semi")}


def classify_lines(orderdetails: DataFrame, orderheaders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct order line with its fact keys and the first reason it is rejected, if any.

    Lines are shuffled by ``orderNumber`` once; the duplicate removal and the
    join to the headers both reuse that partitioning. Headers meet customers
    before they meet lines, and a large customer's orders do so in several tasks.
    """
    lines = orderdetails.select(*LINE_COLUMNS).repartition("orderNumber").dropDuplicates()
    cust = unique_customers(customers).select(
        F.col("customerNumber").alias("cust_no"),
        country_key("country").alias("country_key"),
        F.lit(True).alias("has_customer"),
    )
    headers = unique_orders(orderheaders).select("orderNumber", F.col("customerNumber").alias("cust_no"), "orderDate")
    orders = join_split(headers, cust, "cust_no", "orderNumber", "left", UNPACKED_CUSTOMERS).select(
        "orderNumber",
        F.col("cust_no").alias("customer_id"),
        date_key("orderDate").alias("order_date_key"),
        "country_key",
        "has_customer",
        F.lit(True).alias("has_order"),
    )
    prods = products.select("productCode").distinct().withColumn("has_product", F.lit(True))
    reason = (
        F.when(F.col("has_order").isNull(), REJECT_REASONS[0])
        .when(F.col("has_customer").isNull(), REJECT_REASONS[1])
        .when(F.col("has_product").isNull(), REJECT_REASONS[2])
        .when(F.col("quantityOrdered").isNull() | (F.col("quantityOrdered") <= 0), REJECT_REASONS[3])
        .when(F.col("priceEach").isNull(), REJECT_REASONS[4])
    )
    with_orders = lines.join(orders, "orderNumber", "left")
    return join_split(with_orders, prods, "productCode", "orderNumber", "left").withColumn("reason", reason)


def fact_from_classified(classified: DataFrame) -> DataFrame:
    """The fact rows among classified lines."""
    return classified.where(F.col("reason").isNull()).select(
        F.col("orderNumber").alias("order_id"),
        "customer_id",
        F.col("productCode").alias("product_id"),
        "order_date_key",
        "country_key",
        F.col("quantityOrdered").alias("quantity_ordered"),
        F.col("priceEach").alias("price_each"),
        sales_amount("quantityOrdered", "priceEach").alias("sales_amount"),
    )


def quarantine_from_classified(classified: DataFrame) -> DataFrame:
    """The rejected lines among classified lines, with their reason."""
    return classified.where(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")


def fact_orders(orderdetails: DataFrame, orderheaders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One fact row per distinct valid order line, with its exact sales amount."""
    return fact_from_classified(classify_lines(orderdetails, orderheaders, customers, products))


def order_line_quarantine(
    orderdetails: DataFrame, orderheaders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """The distinct order lines the fact rejects, each with the first reason it fails."""
    return quarantine_from_classified(classify_lines(orderdetails, orderheaders, customers, products))


def build_star(src: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five star tables from the raw tables, all lazy."""
    countries = dim_countries(src["customers"], src["employees"], src["offices"])
    return {
        "fact_orders": fact_orders(src["orderdetails"], src["orderheaders"], src["customers"], src["products"]),
        "dim_customers": dim_customers(src["customers"], countries),
        "dim_products": dim_products(src["products"]),
        "dim_dates": dim_dates(src["orderheaders"]),
        "dim_countries": countries,
    }


def star_join(star: dict[str, DataFrame]) -> DataFrame:
    """Fact rows joined to product, country and date dimensions: the analysis-ready sales lines."""
    names = star["dim_products"].select("product_id", "product_name", "product_line")
    return (
        join_split(star["fact_orders"], names, "product_id", "order_id")
        .join(star["dim_countries"], "country_key")
        .join(star["dim_dates"].select(F.col("date_key").alias("order_date_key"), "full_date"), "order_date_key")
        .select(
            "order_id",
            "customer_id",
            "product_id",
            "product_name",
            "product_line",
            "country",
            "territory",
            "full_date",
            "quantity_ordered",
            "price_each",
            "sales_amount",
        )
    )
