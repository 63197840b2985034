"""Compress vectors to one byte per part, with codebooks found by exact integer k-means."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.pieces import column
from starmart.session import new_run_folder

#: Components are multiplied by this and rounded down to integers.
SCALE = 4096
#: Components from this size on would overflow 64-bit distances; their vectors are left out.
LARGEST = 32768.0
#: Points in a block.
BLOCK = 64
#: Bits per dimension of the grid that the Hilbert curve runs through.
GRID_BITS = 6


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of points along a Hilbert curve through their bounding box.

    Points become grid cells. From the highest bit down, each dimension flips or
    swaps the lower bits of the first one, which turns the curve's quadrants;
    Gray coding then gives the place along the curve, highest bits first.
    """
    low, n_dims = points.min(axis=0), points.shape[1]
    span = np.maximum(points.max(axis=0) - low, 1)
    cells = ((points - low) * ((1 << GRID_BITS) - 1) // span).T.copy()
    bit = 1 << (GRID_BITS - 1)
    while bit > 1:
        below = bit - 1
        for d in range(n_dims):
            is_set = (cells[d] & bit) != 0
            swap = np.where(is_set, 0, (cells[0] ^ cells[d]) & below)
            cells[0] ^= np.where(is_set, below, swap)
            cells[d] ^= swap
        bit >>= 1
    for d in range(1, n_dims):
        cells[d] ^= cells[d - 1]
    flip = np.zeros(len(points), dtype=np.int64)
    bit = 1 << (GRID_BITS - 1)
    while bit > 1:
        flip ^= np.where((cells[-1] & bit) != 0, bit - 1, 0)
        bit >>= 1
    cells ^= flip
    planes = [cells[d] >> b & 1 for b in range(GRID_BITS - 1, -1, -1) for d in range(n_dims)]
    return np.lexsort(np.packbits(np.array(planes, dtype=np.uint8), axis=0)[::-1])


class Blocks(NamedTuple):
    """One part of many vectors: points in Hilbert order, in blocks that know their box and sum."""

    order: np.ndarray  # the vector that each point comes from
    points: np.ndarray  # blocks x BLOCK x dimensions; the last block repeats its last point
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray  # without repeated points
    counts: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> Blocks:
        order, n = hilbert_order(points), len(points)
        n_blocks = -(-n // BLOCK)
        padded = points[order[np.minimum(np.arange(n_blocks * BLOCK), n - 1)]].reshape(n_blocks, BLOCK, -1)
        counts = np.full(n_blocks, BLOCK)
        counts[-1] = n - (n_blocks - 1) * BLOCK
        sums = padded.sum(axis=1)
        sums[-1] = padded[-1, : counts[-1]].sum(axis=0)
        return cls(order.astype(np.int32), padded, padded.min(axis=1), padded.max(axis=1), sums, counts)


def shortlists(blocks: Blocks, entries: np.ndarray) -> np.ndarray:
    """Whether each entry can be the nearest to some point in the box of each block.

    Each block's guess is the entry nearest to the middle of its box. How much
    farther another entry is than the guess is linear in the point, so its least
    value over the box lies in a corner. An entry that is farther even there is
    no candidate for any point of the block.
    """
    middle = blocks.low + blocks.high
    guess = ((middle[:, None, :] - 2 * entries) ** 2).sum(axis=2).argmin(axis=1)
    slope = 2 * (entries[guess][:, None, :] - entries)
    corner = np.where(slope > 0, blocks.low[:, None, :], blocks.high[:, None, :])
    norms = (entries**2).sum(axis=1)
    return (slope * corner).sum(axis=2) + norms - norms[guess][:, None] <= 0


def nearest(blocks: Blocks, entries: np.ndarray, chosen: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point of the ``chosen`` blocks, the nearest candidate entry, the first of equals, and its squared distance."""
    codes = np.zeros((len(chosen), BLOCK), dtype=np.int64)
    least = np.zeros((len(chosen), BLOCK), dtype=np.int64)
    sizes = candidates.sum(axis=1)
    for size in np.unique(sizes):
        same = np.flatnonzero(sizes == size)
        listed = np.nonzero(candidates[same])[1].reshape(len(same), size)
        points, options = blocks.points[chosen[same]], entries[listed]
        distance = np.zeros((len(same), size, BLOCK), dtype=np.int64)
        for d in range(entries.shape[1]):
            distance += (points[:, None, :, d] - options[:, :, None, d]) ** 2
        best = distance.argmin(axis=1)
        codes[same] = np.take_along_axis(listed, best, axis=1)
        least[same] = np.take_along_axis(distance, best[:, None, :], axis=1)[:, 0]
    return codes, least


def entry_sums(blocks: Blocks, entries: np.ndarray) -> np.ndarray:
    """Per entry the number of its points and their componentwise sum; blocks with one candidate are not opened."""
    candidates = shortlists(blocks, entries)
    open_blocks = np.flatnonzero(candidates.sum(axis=1) > 1)
    out = np.zeros((len(entries), 1 + entries.shape[1]), dtype=np.int64)
    closed = np.ones(len(candidates), dtype=bool)
    closed[open_blocks] = False
    np.add.at(out, candidates[closed].argmax(axis=1), np.column_stack([blocks.counts, blocks.sums])[closed])
    if len(open_blocks):
        codes, _ = nearest(blocks, entries, open_blocks, candidates[open_blocks])
        real = np.arange(BLOCK) < blocks.counts[open_blocks][:, None]
        own, points = codes[real], blocks.points[open_blocks][real]
        order = np.argsort(own, kind="stable")
        used, starts = np.unique(own[order], return_index=True)
        sums = np.add.reduceat(np.column_stack([np.ones_like(own), points])[order], starts, axis=0)
        out[used] += sums
    return out


class Compressed(NamedTuple):
    """Codes of all vectors, and the entries that they point to: parts x entries x dimensions."""

    codes: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all entries' components as decimal text, by part, entry and place."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


_STORED = ("order", "points", "low", "high", "sums", "counts")


def _store(batches: Iterator[pa.RecordBatch], n_parts: int) -> Iterator[pa.RecordBatch]:
    """One row per batch of vectors: ids, labels, and the blocks of each part as flat arrays."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = column(batch, "vector").flatten().to_numpy().reshape(batch.num_rows, -1)
        parts = np.split(np.floor(vectors * SCALE).astype(np.int64), n_parts, axis=1)
        found = [Blocks.of(part) for part in parts]
        def one(values: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

        columns = {"ids": one(column(batch, "id")), "labels": one(column(batch, "label"))}
        columns |= {name: one(pa.array(np.concatenate([getattr(b, name).ravel() for b in found]).astype(np.int64))) for name in _STORED}
        yield pa.RecordBatch.from_pydict(columns)


def _read(batch: pa.RecordBatch, row: int, n_parts: int) -> list[Blocks]:
    """The blocks of each part in one stored row."""
    def values(name: str) -> np.ndarray:
        return column(batch, name)[row].values.to_numpy().reshape(n_parts, -1)

    order, points, low, high, sums, counts = map(values, _STORED)
    n_blocks = counts.shape[1]
    return [
        Blocks(order[p], points[p].reshape(n_blocks, BLOCK, -1), *(v[p].reshape(n_blocks, -1) for v in (low, high, sums)), counts[p])
        for p in range(n_parts)
    ]


def compress(
    vectors: DataFrame, n_parts: int = 8, n_entries: int = 16, rounds: int = 6,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> Compressed:
    """Give every vector a code of one byte per part: the nearest entry of that part's codebook.

    Components become integers, ``floor(4096 * x)``, and vectors are cut into
    ``n_parts`` equal consecutive parts. A codebook starts as the parts of the
    ``n_entries`` smallest ids. In each round every entry moves to the mean of
    the parts it is nearest to, rounded down; an entry without parts stays. All
    arithmetic is exact, so the result depends on no order of rows or tasks.

    The vectors are stored once as blocks of neighbours. In a round, the box of
    a block rules out most entries for all of its points at a time, and only the
    sums per entry leave a task.

    ``codes`` has the id, the label, ``code`` (binary) and ``error``, the summed
    squared distance. Left out are null vectors, those with a null or non-finite
    component or one of 32768 or more, and those whose length is not the most
    frequent one. Repeated rows are returned as often as they occur, and a null
    id comes after all others. With fewer vectors than entries, codebooks are
    shorter. An empty table gives empty codes and codebooks. Other columns are
    not returned. Raises ``ValueError`` if the length cannot be cut into parts.
    """
    spark = vectors.sparkSession
    if not 0 < n_entries <= 256:
        raise ValueError("a code of one byte tells 1 to 256 entries apart")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.filter(F.size("vector") > 0).filter(F.forall("vector", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False))))
    length = rows.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or n_parts
    if length % n_parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {n_parts} equal parts")
    rows = rows.filter(F.size("vector") == length)

    folder = new_run_folder(spark, "vector-codes")
    lists = ", ".join(f"{name} array<long>" for name in _STORED)
    kinds = dict(rows.dtypes)
    rows.mapInArrow(lambda b: _store(b, n_parts), f"ids array<{kinds['id']}>, labels array<{kinds['label']}>, {lists}").write.parquet(f"{folder}/blocks")
    stored = spark.read.parquet(f"{folder}/blocks")

    first = rows.orderBy(F.asc_nulls_last("id"), "vector").select("vector").limit(n_entries).collect()
    start = np.array([r["vector"] for r in first], dtype=np.float64).reshape(len(first), n_parts, length // n_parts)
    books = np.floor(start * SCALE).astype(np.int64).transpose(1, 0, 2)
    for _ in range(rounds if len(first) else 0):
        books = _moved(stored, books)

    def assign(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = column(batch, "ids")[row].values
                codes, error = np.zeros((len(ids), n_parts), dtype=np.uint8), np.zeros(len(ids), dtype=np.int64)
                for part, blocks in enumerate(_read(batch, row, n_parts)):
                    found, least = nearest(blocks, books[part], np.arange(len(blocks.counts)), shortlists(blocks, books[part]))
                    codes[blocks.order, part] = found.ravel()[: len(ids)]
                    error[blocks.order] += least.ravel()[: len(ids)]
                code = pa.FixedSizeBinaryArray.from_buffers(pa.binary(n_parts), len(ids), [None, pa.py_buffer(codes.tobytes())]).cast(pa.binary())
                yield pa.RecordBatch.from_pydict({"id": ids, "label": column(batch, "labels")[row].values, "code": code, "error": pa.array(error)})

    codes = stored.mapInArrow(assign, f"id {kinds['id']}, label {kinds['label']}, code binary, error long")
    return Compressed(codes.withColumnsRenamed({"id": id_col, "label": label_col}), books)


def _moved(stored: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry at the mean of its parts, rounded down."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*books.shape[:2], 1 + books.shape[2]), dtype=np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                for part, blocks in enumerate(_read(batch, row, len(books))):
                    total[part] += entry_sums(blocks, books[part])
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size, dtype=np.int32), "total": total.ravel()})

    found = stored.mapInArrow(work, "place int, total long").groupBy("place").agg(F.sum("total").alias("total")).toPandas()
    total = np.zeros((*books.shape[:2], 1 + books.shape[2]), dtype=np.int64)
    total.ravel()[found["place"].to_numpy()] = found["total"].to_numpy()
    counts = total[:, :, :1]
    return np.where(counts > 0, total[:, :, 1:] // np.maximum(counts, 1), books)


def decoded(code: bytes, codebooks: np.ndarray) -> np.ndarray:
    """The vector that a code stands for: the middle of its integer cells, divided by the scale."""
    return np.concatenate([codebooks[part][entry] for part, entry in enumerate(code)]) / SCALE + 0.5 / SCALE
