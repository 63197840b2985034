"""Group documents whose SimHash fingerprints differ in a few bits, with a table per fingerprint segment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.llm.pieces import column, map_pieces, utf8_texts
from starmart.session import new_run_folder

#: Fingerprints that one table entry holds; an entry with more is dealt into parts of about this size.
MOST = 1024
#: Table entries in parts that may be broadcast. Above that they are joined like any other table.
BROADCAST_ROWS = 100_000


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``width`` words, A-Z lower-cased, repeats included.

    A shorter text is one run, and a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    line, width = b" ".join(words), min(width, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends])[: len(words) - width + 1].tolist()
    runs = zip(starts, (ends[width - 1 :] - 1).tolist())
    return np.fromiter((xxhash.xxh64_intdigest(line[a:b], 42) for a, b in runs), dtype=np.uint64, count=len(starts))


def fingerprint(hashes: np.ndarray) -> int:
    """64 bits, each 1 if it is set in more than half of the hashes; zero without hashes."""
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 14):
        part = hashes[k : k + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """The fingerprint of every row's whole text: ``id``, ``print``."""
    texts = docs.select(F.col(id_col).cast("long").alias("__id"), F.col(text_col).alias("__text"))

    def work(piece: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [fingerprint(shingle_hashes(text, width)) for text in utf8_texts(piece, "__text")]
        yield pa.RecordBatch.from_arrays([column(piece, "__id"), pa.array(found, pa.int64())], names=["id", "print"])

    return map_pieces(texts, "__text", work, "id long, print long")


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the links ``a``-``b`` connect, at most one for each end."""
    ends, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right, label = place[: len(a)], place[len(a) :], np.arange(len(ends))
    while True:
        least = np.minimum(label[left], label[right])
        after = label.copy()
        np.minimum.at(after, left, least)
        np.minimum.at(after, right, least)
        after = after[after]
        if (after == label).all():
            own = label != np.arange(len(ends))
            return ends[label[own]], ends[own]
        label = after


def verified_links(batch: pa.RecordBatch, most_differing: int, pairs_at_once: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints in ``here`` and ``there`` of each row, by their whole distance."""
    def flat(name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lists = column(batch, name)
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        return lists.flatten().to_numpy(), np.cumsum(sizes) - sizes, sizes

    (left, a_start, a_size), (right, b_start, b_size) = flat("here"), flat("there")
    ends, row = np.cumsum(a_size * b_size), 0
    while row < batch.num_rows:
        before = int(ends[row - 1]) if row else 0
        last = max(row + 1, int(np.searchsorted(ends, before + pairs_at_once, side="right")))
        counts = a_size[row:last] * b_size[row:last]
        of = np.repeat(np.arange(row, last), counts)
        k = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        a, b = left[a_start[of] + k // b_size[of]], right[b_start[of] + k % b_size[of]]
        near = (np.bitwise_count((a ^ b).view(np.uint64)) <= most_differing) & (a != b)
        first, second = forest(a[near], b[near])
        yield pa.RecordBatch.from_pydict({"a": first, "b": second})
        row = last


def near_fingerprints(prints: DataFrame, most_differing: int = 3, segments: int = 2) -> DataFrame:
    """Links ``a``-``b`` that connect all distinct ``print`` values with ``most_differing`` or fewer differing bits.

    Each fingerprint is cut into ``segments``. Of two that link, some segment
    differs in one bit at most. So there is a table from segment values to
    fingerprints, and each of its entries is compared with itself and with the
    entries whose value has one bit more. The entry with the bit unset looks up
    the other one, so that no two entries meet twice.

    An entry with very many fingerprints is dealt into parts that are compared
    two by two in different tasks. Only links that join something new leave a
    comparison, so that their number does not grow with the pairs.
    """
    if most_differing >= 2 * segments:
        raise ValueError("segments must outnumber half of the differing bits")
    spark, bits = prints.sparkSession, 64 // segments
    cuts = [F.struct(F.lit(s).alias("segment"), F.shiftrightunsigned("print", s * bits).bitwiseAND((1 << bits) - 1).alias("value")) for s in range(segments)]
    cut = prints.select("print", F.explode(F.array(*cuts)).alias("cut")).select("print", "cut.*")

    folder, key = new_run_folder(spark, "fingerprint-table"), ["segment", "value"]
    large = cut.groupBy(*key).count().filter(F.col("count") > MOST)
    large.select(*key, F.ceil(F.col("count") / MOST).cast("int").alias("parts")).write.parquet(f"{folder}/large")
    large = spark.read.parquet(f"{folder}/large")
    large = F.broadcast(large) if large.count() <= BROADCAST_ROWS else large

    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("print"), parts).cast("int")
    table = cut.join(large, key, "left").groupBy(*key, part.alias("part"), parts.alias("parts")).agg(F.collect_list("print").alias("there"))
    table.write.parquet(f"{folder}/table")
    table = spark.read.parquet(f"{folder}/table")

    more = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(bits - 1)), lambda k: F.call_function("getbit", F.col("value"), k) == 0),
        lambda k: F.col("value") + F.call_function("shiftleft", F.lit(1).cast("long"), k),
    )
    around = table.select("segment", F.explode(more).alias("value"), F.col("there").alias("here")).join(large, key, "left")
    around = around.select(*key, "here", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    own = table.filter("parts > 1 OR size(there) > 1").select(*key, F.col("there").alias("here"), F.explode(F.sequence("part", F.col("parts") - 1)).alias("part"))
    met = around.unionByName(own).join(table.drop("parts"), [*key, "part"]).select("here", "there")
    return met.mapInArrow(lambda batches: (links for batch in batches for links in verified_links(batch, most_differing)), "a long, b long")


def group_near_copies(
    docs: DataFrame, width: int = 3, most_differing: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents link when their fingerprints differ in ``most_differing`` bits or
    fewer; the component is the smallest id that a chain of links reaches.

    A null text, like one without words, has fingerprint zero, which links like
    any other. Repeated rows are returned as often as they occur. Rows with a
    null id are grouped too, but name a component only as null where it has no
    other id. An empty table gives an empty result. Other columns are not
    returned.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "fingerprints")
    fingerprints(docs, width, id_col, text_col).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    prints.groupBy("print").agg(F.min("id").alias("first")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    groups = connected_components(near_fingerprints(distinct.select("print"), most_differing)).withColumnRenamed("id", "print")
    grouped = distinct.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    named = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = grouped.join(named, "component").select("print", "component_id")
    return prints.join(labels, "print").select(F.col("id").alias(id_col), _hex(F.col("print")).alias("fingerprint"), "component_id")


def _hex(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))
