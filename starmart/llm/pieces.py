"""Arrow helpers for operators that work through texts in Python, a bounded piece at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def pieces(batches: Iterable[pa.RecordBatch], text_col: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that no piece holds more than ``most_bytes`` of text, unless it is a single row."""
    for batch in batches:
        sizes = np.diff(_offsets(batch.column(batch.schema.get_field_index(text_col))))
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def _offsets(column: pa.Array) -> np.ndarray:
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], dtype=width)[column.offset : column.offset + len(column) + 1].astype(np.int64)


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A column by name, also where other columns differ from it only in case or repeat another name."""
    return batch.column(batch.schema.get_field_index(name))


def utf8_texts(batch: pa.RecordBatch, text_col: str) -> Iterator[bytes]:
    """The texts of a batch as UTF-8 bytes; empty for null."""
    for value in column(batch, text_col).cast(pa.large_binary()):
        yield value.as_py() or b""


class WordHashes(dict):
    """64-bit hashes of words, each computed once while the table is small."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


#: Odd multipliers that mix word hashes by their place in a window.
_PLACES = np.array([xxhash.xxh3_64_intdigest(bytes([k])) | 1 for k in range(64)], dtype=np.uint64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash for each run of ``width`` consecutive words, by its first word."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    mixed = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        mixed += words[k : k + n] * _PLACES[k]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def map_pieces(
    df: DataFrame, text_col: str, work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str, most_bytes: int = 4 << 20
) -> DataFrame:
    """Run ``work`` over bounded pieces of ``df`` inside its tasks."""
    return df.mapInArrow(lambda batches: (out for piece in pieces(batches, text_col, most_bytes) for out in work(piece)), schema)


def extended_schema(df: DataFrame, new: str) -> StructType:
    """The schema of ``df`` with the columns of the DDL text ``new`` at its end, in place of equally named ones."""
    schema, added = StructType(), StructType.fromDDL(new)
    for field in [*df.drop(*added.fieldNames()).schema.fields, *added.fields]:
        schema = schema.add(field)
    return schema


def extended(piece: pa.RecordBatch, new: dict[str, pa.Array]) -> pa.RecordBatch:
    """The piece with new columns at its end, in place of equally named ones."""
    kept = [(f, c) for f, c in zip(piece.schema, piece.columns) if f.name.lower() not in {n.lower() for n in new}]
    schema = pa.schema([f for f, _ in kept] + [pa.field(name, value.type) for name, value in new.items()])
    return pa.RecordBatch.from_arrays([c for _, c in kept] + list(new.values()), schema=schema)


def bucketed(buckets: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """One row per bucket, with its values as lists: far smaller to shuffle than a row per value."""
    order = np.argsort(buckets.astype(np.uint16) if buckets.max(initial=0) < 1 << 16 else buckets, kind="stable")
    buckets = buckets[order]
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    offsets = pa.array(np.append(starts, len(buckets)), pa.int32())
    lists = {name: pa.ListArray.from_arrays(offsets, pa.array(v[order])) for name, v in values.items()}
    return pa.RecordBatch.from_pydict({"bucket": pa.array(buckets[starts], pa.int32()), **lists})


#: Bits of an id filter: two megabytes, whatever the number of ids.
FILTER_BITS = 1 << 24


def mark_possible(docs: DataFrame, ids: DataFrame, id_col: str, mark: str) -> DataFrame:
    """Add the boolean ``mark``: false only for rows whose id is surely not in ``ids`` (column ``id``).

    The ids are hashed to a bit map of fixed size. With very many ids most
    rows are marked; that costs work later on, but loses nothing.
    """
    def bit(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column)), F.lit(FILTER_BITS))

    words = ids.select(bit("id").alias("bit")).groupBy(F.shiftright("bit", 6).alias("__word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("__mask")
    )
    return (
        docs.withColumn("__bit", bit(id_col)).withColumn("__word", F.shiftright("__bit", 6))
        .join(F.broadcast(words), "__word", "left")
        .withColumn(mark, F.coalesce(F.expr("shiftrightunsigned(__mask, cast(__bit & 63 as int)) & 1") == 1, F.lit(False)))
        .drop("__bit", "__word", "__mask")
    )
