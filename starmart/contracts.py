"""Declarative contracts of the source tables and of the star.

One place states each table's columns and declared types, keys, foreign keys,
required columns, text length limits and business rules. The readers, the
ETL and the data-quality checks all take their rules from here.
"""

from __future__ import annotations

from dataclasses import dataclass

import re

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Declared schemas of the eight source tables, in column order.
SOURCE_SCHEMAS: dict[str, str] = {
    "offices": (
        "officeCode string, city string, phone string, addressLine1 string, addressLine2 string, "
        "state string, country string, postalCode string, territory string"
    ),
    "employees": (
        "employeeNumber bigint, lastName string, firstName string, extension string, email string, "
        "officeCode string, reportsTo bigint, jobTitle string"
    ),
    "productlines": "productLine string, textDescription string, htmlDescription string, image binary",
    "products": (
        "productCode string, productName string, productLine string, productScale string, "
        "productVendor string, productDescription string, quantityInStock smallint, "
        "buyPrice decimal(10,2), MSRP decimal(10,2)"
    ),
    "customers": (
        "customerNumber bigint, customerName string, contactLastName string, contactFirstName string, "
        "phone string, addressLine1 string, addressLine2 string, city string, state string, "
        "postalCode string, country string, salesRepEmployeeNumber bigint, creditLimit decimal(10,2)"
    ),
    "orderheaders": (
        "orderNumber bigint, orderDate date, requiredDate date, shippedDate date, status string, "
        "comments string, customerNumber bigint"
    ),
    "orderdetails": (
        "orderNumber bigint, productCode string, quantityOrdered int, priceEach decimal(10,2), "
        "orderLineNumber smallint"
    ),
    "payments": "customerNumber bigint, checkNumber string, paymentDate date, amount decimal(10,2)",
}

# The event feed and the archive dump text, which are raw inputs but not source tables.
FEED_SCHEMAS: dict[str, str] = {
    "order_changes": (
        "change_id bigint, orderNumber bigint, status string, shippedDate date, note string, "
        "changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "dump_lines": "line_no bigint, line string",
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)
RAW_TABLES: tuple[str, ...] = SOURCE_TABLES + tuple(FEED_SCHEMAS)

# Columns that may hold NULL; every other source column is required.
NULLABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "offices": ("addressLine2", "state"),
    "employees": ("reportsTo",),
    "productlines": ("textDescription", "htmlDescription", "image"),
    "products": (),
    "customers": ("addressLine2", "state", "postalCode", "salesRepEmployeeNumber", "creditLimit"),
    "orderheaders": ("shippedDate", "comments"),
    "orderdetails": (),
    "payments": (),
}

# Primary keys, simple or composite.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "offices": ("officeCode",),
    "employees": ("employeeNumber",),
    "productlines": ("productLine",),
    "products": ("productCode",),
    "customers": ("customerNumber",),
    "orderheaders": ("orderNumber",),
    "orderdetails": ("orderNumber", "productCode"),
    "payments": ("customerNumber", "checkNumber"),
}


@dataclass(frozen=True)
class ForeignKey:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str

    @property
    def subject(self) -> str:
        return f"{self.child_column}->{self.parent_table}.{self.parent_column}"


# Foreign keys of the source, including the event feed's reference to orders.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("customers", "salesRepEmployeeNumber", "employees", "employeeNumber"),
    ForeignKey("employees", "reportsTo", "employees", "employeeNumber"),
    ForeignKey("employees", "officeCode", "offices", "officeCode"),
    ForeignKey("products", "productLine", "productlines", "productLine"),
    ForeignKey("orderheaders", "customerNumber", "customers", "customerNumber"),
    ForeignKey("payments", "customerNumber", "customers", "customerNumber"),
    ForeignKey("orderdetails", "orderNumber", "orderheaders", "orderNumber"),
    ForeignKey("order_changes", "orderNumber", "orderheaders", "orderNumber"),
    ForeignKey("orderdetails", "productCode", "products", "productCode"),
)

# Free-text columns with no declared length.
UNBOUNDED_TEXT: frozenset[tuple[str, str]] = frozenset(
    {("products", "productDescription"), ("productlines", "htmlDescription"), ("orderheaders", "comments")}
)

# Declared text lengths in characters that differ from the default of 50.
TEXT_LENGTHS: dict[tuple[str, str], int] = {
    ("products", "productCode"): 15,
    ("orderdetails", "productCode"): 15,
    ("offices", "postalCode"): 15,
    ("customers", "postalCode"): 15,
    ("orderheaders", "status"): 15,
    ("products", "productName"): 70,
    ("employees", "email"): 100,
    ("employees", "extension"): 10,
    ("offices", "officeCode"): 10,
    ("employees", "officeCode"): 10,
    ("products", "productScale"): 10,
    ("offices", "territory"): 10,
    ("productlines", "textDescription"): 4000,
}
DEFAULT_TEXT_LENGTH = 50


def text_limits() -> list[tuple[str, str, int]]:
    """(table, column, limit) for every length-checked text column, in schema order."""
    out = []
    for table in SOURCE_TABLES:
        for field in schema_of(table).fields:
            if field.dataType.typeName() != "string" or (table, field.name) in UNBOUNDED_TEXT:
                continue
            out.append((table, field.name, TEXT_LENGTHS.get((table, field.name), DEFAULT_TEXT_LENGTH)))
    return out


@dataclass(frozen=True)
class Rule:
    name: str
    table: str
    predicate: str  # Spark SQL; a row breaks the rule when this is false
    severity: str = "error"
    null_passes: bool = True


# Named business rules of the source tables. A NULL operand passes unless stated.
BUSINESS_RULES: tuple[Rule, ...] = (
    Rule("quantity_positive", "orderdetails", "quantityOrdered > 0"),
    Rule("price_positive", "orderdetails", "priceEach > 0"),
    Rule("amount_positive", "payments", "amount > 0"),
    Rule("credit_nonnegative", "customers", "creditLimit >= 0"),
    Rule("buy_le_msrp", "products", "buyPrice <= MSRP"),
    Rule("required_after_order", "orderheaders", "requiredDate >= orderDate"),
    Rule("shipped_after_order", "orderheaders", "shippedDate >= orderDate"),
    Rule(
        "shipped_has_date",
        "orderheaders",
        "NOT (lower(trim(status)) = 'shipped') OR shippedDate IS NOT NULL",
        null_passes=False,
    ),
    Rule("shipped_on_time", "orderheaders", "shippedDate <= requiredDate", severity="warn"),
)

# The star: table name -> schema, in contract column order.
STAR_SCHEMAS: dict[str, str] = {
    "fact_orders": (
        "order_id bigint, customer_id bigint, product_id string, order_date_key int, country_key bigint, "
        "quantity_ordered int, price_each decimal(10,2), sales_amount decimal(21,2)"
    ),
    "dim_customers": "customer_id bigint, customer_name string, contact_name string, city string, country string",
    "dim_products": "product_id string, product_name string, product_line string, product_vendor string",
    "dim_dates": "date_key int, full_date date, year int, quarter int, month int, day int",
    "dim_countries": "country_key bigint, country string, territory string",
}
STAR_TABLES: tuple[str, ...] = tuple(STAR_SCHEMAS)

# Unique key of each dimension and the fact column that references it.
DIMENSION_KEYS: dict[str, tuple[str, str]] = {
    "dim_customers": ("customer_id", "customer_id"),
    "dim_products": ("product_id", "product_id"),
    "dim_dates": ("date_key", "order_date_key"),
    "dim_countries": ("country_key", "country_key"),
}

QUARANTINE_SCHEMA = (
    "orderNumber bigint, productCode string, quantityOrdered int, priceEach decimal(10,2), "
    "orderLineNumber smallint, reason string"
)

# Canonical spellings of order statuses.
ORDER_STATUSES: tuple[str, ...] = ("Shipped", "Cancelled", "In Process", "On Hold", "Resolved", "Disputed")


# The type names the contracts use.
_SIMPLE_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "smallint": ShortType(),
    "binary": BinaryType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _type_of(name: str) -> DataType:
    decimal = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    if decimal:
        return DecimalType(int(decimal.group(1)), int(decimal.group(2)))
    return _SIMPLE_TYPES[name]


def schema_of(table: str) -> StructType:
    """The declared StructType of a source, feed or star table (needs no Spark session)."""
    text = SOURCE_SCHEMAS.get(table) or FEED_SCHEMAS.get(table) or STAR_SCHEMAS.get(table)
    if text is None:
        raise KeyError(f"no contract for table {table!r}")
    columns = re.split(r",\s*(?![^()]*\))", text)
    return StructType([StructField(c.split(" ", 1)[0], _type_of(c.split(" ", 1)[1].strip())) for c in columns])


def required_columns(table: str) -> list[str]:
    nullable = set(NULLABLE_COLUMNS[table])
    return [f.name for f in schema_of(table).fields if f.name not in nullable]
