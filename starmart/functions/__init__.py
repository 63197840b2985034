"""Column expressions shared by every job: cleaning, keys, money and dates."""

from starmart.functions.columns import (
    MONEY,
    TOTAL,
    as_datetime,
    clean_country,
    contact_name,
    country_group,
    country_key,
    date_key,
    date_parts,
    sales_amount,
    strip,
    to_total,
)

__all__ = [
    "MONEY",
    "TOTAL",
    "as_datetime",
    "clean_country",
    "contact_name",
    "country_group",
    "country_key",
    "date_key",
    "date_parts",
    "sales_amount",
    "strip",
    "to_total",
]
