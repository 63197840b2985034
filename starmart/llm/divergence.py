"""Compare how sources of one language use its words, by exact integer shares."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.pieces import column, pieces, utf8_texts
from starmart.session import new_run_folder

#: Maps A-Z to a-z and every other ASCII character that is no letter to a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Term counts, of all sources and languages, that share one block of terms.
BLOCK_ROWS = 1 << 16


def terms(text: bytes) -> list[bytes]:
    """Runs of letters and of characters outside ASCII, in order."""
    return text.translate(_FOLD).split()


def count_terms(texts: DataFrame) -> DataFrame:
    """Occurrences and documents of each term: ``lang``, ``source``, ``term``, ``count``, ``docs``.

    ``texts`` has ``lang``, ``source`` and ``__text``. Every group also has a
    row with a null term, so that groups without terms are kept.
    """
    def table(seen: dict) -> pa.RecordBatch:
        rows = [(*group, term, n, docs[term]) for group, (counts, docs) in seen.items() for term, n in counts.items()]
        rows += [(*group, None, 0, 0) for group in seen]
        kinds = {"lang": pa.string(), "source": pa.string(), "term": pa.binary(), "count": pa.int64(), "docs": pa.int64()}
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = defaultdict(lambda: (Counter(), Counter()))
        for piece in pieces(batches, "__text"):
            groups = zip(column(piece, "lang").to_pylist(), column(piece, "source").to_pylist())
            for group, text in zip(groups, utf8_texts(piece, "__text")):
                counts, docs = seen[group]
                found = terms(text)
                counts.update(found)
                docs.update(set(found))
            if sum(len(counts) for counts, _ in seen.values()) > 400_000:
                yield table(seen)
                seen.clear()
        yield table(seen)

    partial = texts.mapInArrow(count, "lang string, source string, term binary, count long, docs long")
    sums = partial.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    return sums.withColumn("term", F.col("term").cast("string"))


def share(count: Column, n: Column, v: Column) -> Column:
    """``1 + floor(10**9 * (count + 2) / (n + 2 * v))``, by long division so that no product overflows."""
    whole, rest, out = F.greatest(n + 2 * v, F.lit(1)), count + 2, F.lit(0).cast("long")
    for _ in range(3):
        out = out * 1000 + F.call_function("div", rest * 1000, whole)
        rest = rest * 1000 % whole
    return out + 1


def difference(p, q):
    """``floor((p - q)**2 / (p + q))`` of two shares, for arrays."""
    return (p - q) * (p - q) // (p + q)


def pair_difference(
    left: np.ndarray, left_shares: np.ndarray, left_absent: int, right: np.ndarray, right_shares: np.ndarray, right_absent: int, n_terms: int
) -> int:
    """The summed difference of two sources over ``n_terms`` terms, of which each lists only its own.

    The shorter sorted list is looked up in the longer one. Terms of one source
    meet the share that the other gives to terms it lacks; terms that both lack
    all differ alike.
    """
    if len(left) > len(right):
        return pair_difference(right, right_shares, right_absent, left, left_shares, left_absent, n_terms)
    at = np.searchsorted(right, left)
    both = at < len(right)
    both[both] = right[at[both]] == left[both]
    alone = np.ones(len(right), dtype=bool)
    alone[at[both]] = False
    total = difference(left_shares[both], right_shares[at[both]]).sum() + difference(left_shares[~both], right_absent).sum()
    total += difference(right_shares[alone], left_absent).sum()
    return int(total) + (n_terms - len(left) - int(alone.sum())) * difference(left_absent, right_absent)


def _price_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        def lists(name: str, batch: pa.RecordBatch = batch) -> list[np.ndarray]:
            found = column(batch, name)
            values, ends = found.flatten().to_numpy(), np.cumsum(found.value_lengths().to_numpy())
            return np.split(values, ends[:-1])

        def numbers(name: str, batch: pa.RecordBatch = batch) -> list[int]:
            return column(batch, name).to_pylist()

        if batch.num_rows:
            sides = [(lists(f"{s}_terms"), lists(f"{s}_shares"), numbers(f"{s}_absent")) for s in "ab"]
            values = [pair_difference(*row) for row in zip(*sides[0], *sides[1], numbers("n_terms"))]
            names = ["lang", "a", "b"]
            yield pa.RecordBatch.from_arrays([*(column(batch, n) for n in names), pa.array(values, pa.int64())], names=[*names, "value"])


def _term_blocks(counts: DataFrame, least_docs: int) -> DataFrame:
    """Per language, source and block of terms: the kept terms in order, numbered, with their counts.

    Terms are dealt into blocks by hash, so a row stays bounded however many
    terms a language has. Each source has a row in every block.
    """
    blocks = 1 + counts.count() // BLOCK_ROWS
    block = F.when(F.col("term").isNull(), F.sequence(F.lit(0), F.lit(blocks - 1))).otherwise(F.array(F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int")))
    dealt = counts.withColumn("block", F.explode(block)).repartition("lang", "block")
    in_block = Window.partitionBy("lang", "block")
    in_term = Window.partitionBy("lang", "block", "term")
    kept = (
        dealt.withColumns({"all_docs": F.sum("docs").over(in_term), "lang_count": F.sum("count").over(in_term)})
        .filter(F.col("term").isNull() | (F.col("all_docs") >= least_docs))
        .withColumn("number", F.dense_rank().over(in_block.orderBy("term")) - 1)
        .withColumn("n_terms", F.max("number").over(in_block).cast("long"))
    )
    entry = F.when(F.col("term").isNotNull(), F.struct("number", "term", "count", "lang_count"))
    rows = kept.groupBy("lang", "block", "source", "n_terms").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return rows.select("lang", "block", "source", "n_terms", *[F.col(f"entries.{c}").alias(c) for c in ("number", "term", "count", "lang_count")])


def audit_sources(
    docs: DataFrame, least_docs: int = 10, top: int = 10, lang_col: str = "lang", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """How far the word use of each source is from the other sources of its language, and which words it overuses.

    A language keeps the terms that occur in ``least_docs`` of its documents or
    more. A source gives each kept term a smoothed share, in billionths, and two
    shares p and q differ by (p - q)**2 / (p + q), rounded down. Rows have
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. With part
    ``pair`` the item is another source and the value their summed difference.
    With part ``term`` it is one of the ``top`` terms that the source uses more
    than its language does.

    Null texts, languages and sources are empty ones, which group like any
    other. Repeated rows count as documents of their own. A source without kept
    terms still has its pairs, and the only source of a language has none. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "source-audit")
    empty = F.lit("")
    texts = docs.select(F.coalesce(lang_col, empty).alias("lang"), F.coalesce(source_col, empty).alias("source"), F.col(text_col).alias("__text"))
    count_terms(texts).write.parquet(f"{folder}/counts")
    _term_blocks(spark.read.parquet(f"{folder}/counts"), least_docs).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    zero = F.lit(0).cast("long")
    sizes = blocks.groupBy("lang", "source").agg(F.sum(F.aggregate("count", zero, lambda a, b: a + b)).alias("n"), F.sum("n_terms").alias("v"))
    sizes = sizes.withColumn("lang_n", F.sum("n").over(Window.partitionBy("lang")))
    sized = blocks.join(sizes, ["lang", "source"]).withColumn("shares", F.transform("count", lambda c: share(c, F.col("n"), F.col("v"))))

    def side(name: str) -> DataFrame:
        own = {"source": name, "number": f"{name}_terms", "shares": f"{name}_shares", "absent": f"{name}_absent"}
        rows = sized.withColumn("absent", share(zero, F.col("n"), F.col("v")))
        return rows.select("lang", "block", *(["n_terms"] if name == "a" else []), *[F.col(c).alias(n) for c, n in own.items()])

    tasks = side("a").join(side("b"), ["lang", "block"]).filter("a < b")
    pairs = tasks.mapInArrow(_price_pairs, "lang string, a string, b string, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = pairs.select("lang", both.alias("p"), "value").select("lang", "p.source", F.lit("pair").alias("part"), "p.item", "value")

    used = sized.select("lang", "source", "lang_n", "v", F.explode(F.arrays_zip("term", "shares", "lang_count")).alias("t"))
    used = used.select("lang", "source", F.col("t.term").alias("item"), F.col("t.shares").alias("p"), share(F.col("t.lang_count"), F.col("lang_n"), F.col("v")).alias("q"))
    over = used.filter("p > q").select("lang", "source", F.lit("term").alias("part"), "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", place).unionByName(over.withColumn("rank", place).filter(F.col("rank") <= top))
