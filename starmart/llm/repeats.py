"""Remove passages that repeat word for word from an earlier document."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.pieces import (
    WordHashes, bucketed, column, extended, extended_schema, map_pieces, mark_possible, utf8_texts, window_hashes,
)
from starmart.session import new_run_folder

_BUCKETED = "bucket int, ids array<long>, keys {}"
#: Text that a task works through at a time; the arrays of its runs take many times as much memory.
_PIECE = 1 << 20


class Runs(NamedTuple):
    """All runs of some number of words inside the texts of a piece, as parallel arrays."""

    text: np.ndarray  # number of the text in the piece
    place: np.ndarray  # first word, counted within the text
    start: np.ndarray  # first word, counted over all texts of the piece
    hash: np.ndarray

    def where(self, chosen: np.ndarray) -> Runs:
        return Runs(*(values[chosen] for values in self))


def word_hashes(texts: list[list[bytes]], hashes: WordHashes) -> np.ndarray:
    return hashes.of(list(chain.from_iterable(texts)))


def runs(line: np.ndarray, lengths: np.ndarray, width: int) -> Runs:
    """The runs of ``width`` words in texts of the given lengths, whose word hashes follow each other in ``line``."""
    found = window_hashes(line, width)
    text = np.repeat(np.arange(len(lengths)), lengths)[: len(found)]
    place = np.arange(len(found)) - (np.cumsum(lengths) - lengths)[text]
    start = np.flatnonzero(place + width <= lengths[text])
    return Runs(text[start], place[start], start, found[start])


def listed(text: np.ndarray, values: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value stands in the list that belongs to its text; a null list is empty."""
    def of_text(numbers: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.array(values.astype(np.int64) + numbers * 0x1E3779B97F4A7C15)

    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    known = of_text(np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy(zero_copy_only=False))
    return pc.is_in(of_text(text, values), value_set=known).to_numpy(zero_copy_only=False)


def _split(found: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each block, and 30 more bits of its hash."""
    return (found % np.uint64(n_buckets)).astype(np.int32), (found // np.uint64(n_buckets)).astype(np.int64) & 0x3FFFFFFF


def _blocks(block: int, n_buckets: int) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    """Every rolling run of ``block`` words as a probe; the lowest key bit tells the reference blocks."""
    hashes = WordHashes()

    def work(piece: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = [text.split() for text in utf8_texts(piece, "__text")]
        found = runs(word_hashes(texts, hashes), np.array([len(t) for t in texts]), block)
        buckets, keys = _split(found.hash, n_buckets)
        ids = column(piece, "__id").to_numpy(zero_copy_only=False)[found.text]
        yield bucketed(buckets, ids=ids, keys=(keys << 1 | (found.place % block == 0)).astype(np.int32))

    return work


def _windows(width: int, block: int, n_buckets: int) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    """The runs of ``width`` words around the reference blocks listed in ``__blocks``.

    Each run holds the first reference block at or after its start.
    """
    hashes = WordHashes()

    def work(piece: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = [text.split() for text in utf8_texts(piece, "__text")]
        line, lengths = word_hashes(texts, hashes), np.array([len(t) for t in texts])
        blocks = runs(line, lengths, block)
        blocks = blocks.where(blocks.place % block == 0)
        met = np.zeros(len(line), dtype=bool)
        met[blocks.start[listed(blocks.text, _split(blocks.hash, n_buckets)[1], column(piece, "__blocks"))]] = True
        found = runs(line, lengths, width)
        found = found.where(met[found.start + -found.place % block])
        ids = column(piece, "__id").to_numpy(zero_copy_only=False)[found.text]
        yield bucketed((found.hash % np.uint64(n_buckets)).astype(np.int32), ids=ids, keys=found.hash.view(np.int64))

    return work


def _unpacked(packed: DataFrame) -> DataFrame:
    """One row per id and key; the rows of a bucket lie in one partition, which later windows reuse."""
    return packed.repartition("bucket").select("bucket", F.inline(F.arrays_zip("ids", "keys"))).toDF("bucket", "id", "key")


def shared_blocks(texts: DataFrame, block: int, n_buckets: int) -> DataFrame:
    """Per document (``id``), the reference blocks that a probe of another document meets (``blocks``).

    Reference blocks are the runs of ``block`` words at places divisible by
    ``block``; probes are the runs at every place.
    """
    packed = map_pieces(texts, "__text", _blocks(block, n_buckets), _BUCKETED.format("array<int>"), _PIECE)
    rows = _unpacked(packed)
    rows = rows.select("bucket", "id", F.shiftright("key", 1).alias("block"), F.col("key").bitwiseAND(1).alias("is_reference"))
    same = Window.partitionBy("block", "bucket")
    met = rows.withColumn("met", F.min("id").over(same) < F.max("id").over(same)).filter("met AND is_reference = 1")
    return met.groupBy("id").agg(F.collect_set("block").alias("blocks"))


def repeated_windows(texts: DataFrame, width: int, block: int, n_buckets: int) -> DataFrame:
    """Per document (``__of``), hashes of its ``width``-word windows that a document with a smaller id has, too.

    Only windows around the shared blocks (``__blocks``) can be such.
    """
    packed = map_pieces(texts, "__text", _windows(width, block, n_buckets), _BUCKETED.format("array<long>"), _PIECE)
    rows = _unpacked(packed)
    first = F.min("id").over(Window.partitionBy("key", "bucket"))
    later = rows.withColumn("first", first).filter(F.col("id") > F.col("first"))
    return later.groupBy(F.col("id").alias("__of")).agg(F.collect_set("key").alias("__repeats"))


def _cut(width: int) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    """Extend repeated windows to maximal passages and keep the words outside them."""
    hashes = WordHashes()

    def work(piece: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts, repeats = [text.split() for text in utf8_texts(piece, "__text")], column(piece, "__repeats")
        n_words = np.array([len(t) for t in texts])
        repeating = repeats.is_valid().to_numpy(zero_copy_only=False)
        lengths = np.where(repeating, n_words, 0)
        found = runs(word_hashes([t for t, r in zip(texts, repeating) if r], hashes), lengths, width)
        hit = found.start[listed(found.text, found.hash.view(np.int64), repeats)]
        edges = np.zeros(lengths.sum() + 1, dtype=np.int64)
        np.add.at(edges, hit, 1)
        np.add.at(edges, hit + width, -1)
        stays, ends = np.cumsum(edges)[:-1] == 0, np.cumsum(lengths)
        for k in np.flatnonzero(repeating):
            texts[k] = [texts[k][w] for w in np.flatnonzero(stays[ends[k] - lengths[k] : ends[k]])]
        yield extended(piece, {
            "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_words - [len(t) for t in texts], pa.int64()),
            "kept_text": pa.array([b" ".join(t).decode() for t in texts], pa.string()),
        })

    return work


def remove_repeats(docs: DataFrame, width: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` to every document.

    A word is removed if it lies in a run of ``width`` words or more that also
    occurs in a document with a smaller id. First, fixed blocks of about half
    that width are met with every rolling run of the same width: any longer
    common run holds such a block. Then only the windows around blocks that
    were met are compared. ``kept_text`` has the kept words, joined by single
    spaces.

    A null text has no words. Rows with a null id count as the earliest
    document. Rows that share an id never remove words from each other. An
    empty table gives an empty result. Existing columns named like the new
    ones are replaced.
    """
    n_buckets, block = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), (width + 1) // 2
    own = docs.drop("n_words", "n_removed", "kept_text").withColumn("__id", F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))))
    own = own.withColumnRenamed(text_col, "__text")
    texts = own.select("__id", "__text")
    folder = new_run_folder(docs.sparkSession, "shared-blocks")
    shared_blocks(texts, block, n_buckets).write.parquet(folder)
    shared = docs.sparkSession.read.parquet(folder)
    marked = mark_possible(own, shared, "__id", "__suspect")
    suspects = marked.filter("__suspect")
    around = suspects.select("__id", "__text").join(shared.toDF("__id", "__blocks"), "__id")
    repeats = repeated_windows(around, width, block, n_buckets)

    none = F.lit(None).cast("array<long>").alias("__repeats")
    joined = suspects.join(repeats, F.col("__id") == F.col("__of"), "left").select(*own.columns, "__repeats")
    every = marked.filter("NOT __suspect").select(*own.columns, none).unionByName(joined)
    new = "n_words long, n_removed long, kept_text string"
    return map_pieces(every, "__text", _cut(width), extended_schema(every, new), _PIECE).drop("__id", "__repeats").withColumnRenamed("__text", text_col)
