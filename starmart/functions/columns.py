"""Column expressions: text cleaning, surrogate keys, money and calendar parts.

Every function takes and returns ``Column`` objects, so the work stays inside
Catalyst and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money of one line and of any aggregate of lines.
MONEY = "decimal(10,2)"
LINE_AMOUNT = "decimal(21,2)"
TOTAL = "decimal(38,2)"

# Leading or trailing white space: ASCII space, tab, line breaks and the
# no-break spaces that arrive from copied text.
_EDGE_SPACE = r"^[\s\u00A0\u2007\u202F\uFEFF]+|[\s\u00A0\u2007\u202F\uFEFF]+$"

# The characters that it removes.
SPACE = " \t\n\x0b\f\r\u00a0\u2007\u202f\ufeff"

UNKNOWN = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space; NULL stays NULL, blank becomes ''."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def country_group(c: Column | str) -> Column:
    """The grouping form of a country: stripped and lower-cased, 'unknown' for NULL or blank."""
    s = strip(c)
    return F.when(s.isNull() | (s == ""), F.lit(UNKNOWN.lower())).otherwise(F.lower(s))


def clean_country(c: Column | str) -> Column:
    """A stripped country, or 'Unknown' when NULL or blank (spelling kept)."""
    s = strip(c)
    return F.when(s.isNull() | (s == ""), F.lit(UNKNOWN)).otherwise(s)


def country_key(c: Column | str) -> Column:
    """Stable bigint key of a country: 60 bits of the MD5 of its grouping form.

    Needs no global numbering, so it is the same in every run and a new
    country never changes an existing key.
    """
    return F.conv(F.substring(F.md5(country_group(c)), 1, 15), 16, 10).cast("bigint")


def date_key(d: Column | str) -> Column:
    """yyyyMMdd as an int, one to one with the date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(d: Column | str) -> list[Column]:
    """Calendar year, quarter, month and day of month, as ints."""
    d = _col(d)
    return [
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
    ]


def contact_name(first: Column | str, last: Column | str) -> Column:
    """Stripped first and last name joined by one space; the other part alone when one is empty."""
    f, l = strip(first), strip(last)
    f = F.when(f == "", None).otherwise(f)
    l = F.when(l == "", None).otherwise(l)
    return F.coalesce(F.concat_ws(" ", f, l), F.lit(""))


def sales_amount(quantity: Column | str, price: Column | str) -> Column:
    """Exact quantity times unit price: int * decimal(10,2) is decimal(21,2)."""
    return (_col(quantity).cast("int") * _col(price).cast(MONEY)).cast(LINE_AMOUNT)


def to_total(c: Column | str) -> Column:
    """A summed amount widened to the common total type."""
    return _col(c).cast(TOTAL)


def as_datetime(d: Column | str) -> Column:
    """A date as a wall-clock datetime at midnight, independent of session time zone."""
    return _col(d).cast("timestamp_ntz")


def zero_total() -> Column:
    """0.00 as a total, for groups with nothing to sum."""
    return F.lit(0).cast(TOTAL)
