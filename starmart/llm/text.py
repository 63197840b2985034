"""Column expressions and helpers for text that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` uses it.

    Inside higher-order functions Spark computes an outer expression anew for
    every element; a lambda variable holds its value instead.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text, in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def n_words(text: Column) -> Column:
    """How many words a text has; 0 for a null text."""
    return F.size(words(text)).cast("long")


def other_columns(table: DataFrame, new: list[str]) -> list[str]:
    """The columns that do not clash with new ones; Spark tells names apart without regard to case."""
    taken = {name.lower() for name in new}
    return [c for c in table.columns if c.lower() not in taken]


def running_sums(numbers: Column, block: int = 64) -> Column:
    """The sum up to and including each element of an array of integers.

    An array that grows by one element is copied each time. So only arrays of a
    block's length grow that way, each from the sum of the blocks before it.
    """
    def grown(values: Column, start: Column) -> Column:
        return F.aggregate(
            values, F.struct(start.alias("at"), F.array().cast("array<int>").alias("sums")),
            lambda s, x: F.struct((s["at"] + x).alias("at"), F.concat(s["sums"], F.array(s["at"] + x)).alias("sums")), lambda s: s["sums"],
        )

    def summed(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(block))
        blocks = F.transform(starts, lambda k: F.slice(values, k, block))
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda s, x: s + x))
        return let(F.struct(blocks.alias("blocks"), grown(totals, F.lit(0)).alias("ends")), lambda b: F.flatten(
            F.transform(b["blocks"], lambda values, k: grown(values, F.coalesce(F.get(b["ends"], k - 1), F.lit(0))))
        ))

    return let(numbers, summed)
