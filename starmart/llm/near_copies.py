"""Group documents whose word shingles overlap and count their links: an exact Jaccard join."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.llm.pieces import WordHashes, bucketed, column, map_pieces, mark_possible, utf8_texts, window_hashes
from starmart.session import new_run_folder

#: A shingle is common if this many documents hold it.
COMMON_FROM = 32
#: Bits that tell common from rare shingles: eight megabytes, whatever the size of the corpus.
COMMON_BITS = 1 << 26
#: Tasks that share the holders of one pair of common shingles.
HOLDER_PARTS = 16


def shingle_set(text: bytes, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted 63-bit hashes of a text's distinct ``width``-word shingles; a shorter text is one shingle."""
    words = hashes.of(text.lower().split())
    return np.unique(window_hashes(words, min(width, len(words))) >> np.uint64(1)) if len(words) else words


def common_shingles(texts: DataFrame, width: int, n_buckets: int) -> np.ndarray:
    """A bit map of the shingles that many documents hold, by the lowest bits of their hashes.

    It only decides which way a shingle is indexed, and does so alike for all
    documents. Shingles that share a bit with a common one, or a full map, cost
    time but lose no link.
    """
    hashes = WordHashes()

    def work(piece: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        low = np.concatenate([shingle_set(t, width, hashes) for t in utf8_texts(piece, "__text")]) & np.uint64(0xFFFFFFFF)
        low = low.astype(np.int64)
        yield bucketed(low % n_buckets, keys=(low // n_buckets - (1 << 31)).astype(np.int32))

    packed = map_pieces(texts, "__text", work, "bucket int, keys array<int>")
    counts = packed.repartition("bucket").select("bucket", F.explode("keys").alias("key")).groupBy("key", "bucket").count()
    bit = ((F.col("key").cast("long") + (1 << 31)) * n_buckets + F.col("bucket")) % COMMON_BITS
    words = counts.filter(F.col("count") >= COMMON_FROM).select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("mask")
    ).toPandas()
    bits = np.zeros(COMMON_BITS // 64, dtype=np.int64)
    bits[words["word"].to_numpy(np.int64)] = words["mask"].to_numpy(np.int64)
    return bits


def index_keys(shingles: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a document: single rare shingles, and pairs of common ones.

    Take all shingles in one order, rare before common, then by hash. Two
    linked documents share a shingle among their first n - ceil(t * n) + 1. If
    the first one they share is rare, it is a single key of both. If not, all
    they share is common. Of the d shingles that at most differ between linked
    documents, the rare ones are used up, and each of the others can part at
    most two neighbours in a list of common shingles. So among the first
    2 * (d - rare) + 2 common shingles, two neighbours are the same in both.
    """
    n = len(shingles)
    bit = (shingles & np.uint64(COMMON_BITS - 1)).astype(np.int64)
    is_common = (common[bit >> 6] >> (bit & 63)) & 1 == 1
    rare, often = shingles[~is_common], shingles[is_common]
    differing = (100 - percent) * n // percent
    pairs = often[: 2 * (differing - len(rare)) + 2] if len(rare) <= differing else often[:0]
    return rare[: n - -(-percent * n // 100) + 1], window_hashes(pairs, 2)


def _index(width: int, percent: int, common: Callable[[], np.ndarray]) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    hashes = WordHashes()

    def work(piece: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = []
        for key, text in zip(column(piece, "__id").to_pylist(), utf8_texts(piece, "__text")):
            shingles = shingle_set(text, width, hashes)
            single, pairs = index_keys(shingles, common(), percent)
            digest = xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else b"alone" + str(key).encode()
            rows.append((key, len(shingles), digest, single.view(np.int64), pairs.view(np.int64)))
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        names = ["id", "n", "class", "single", "pairs"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return work


def rare_candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a rare single key and can still be similar enough.

    A rare shingle has fewer than ``COMMON_FROM`` documents, which bounds the
    pairs of each. Up to the place where the shorter list of keys ends, both
    lists are complete; a pair that already differs in too many keys there is
    no link.
    """
    keys = classes.select("id", "n", F.explode("single").alias("key"))
    shared = keys.withColumn("holders", F.count("*").over(Window.partitionBy("key"))).filter("holders > 1")
    held = shared.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("id", "n"))).alias("d"))
    pairs = held.select(F.explode(F.expr(f"""
        flatten(transform(d, (x, i) -> transform(
            filter(slice(d, i + 2, size(d)), y -> 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)),
            y -> struct(x.id AS a, y.id AS b))))""")).alias("p")).select("p.*").distinct()
    lists = classes.select("id", "n", "single", F.expr(
        f"CASE WHEN size(single) < n - ({percent} * n + 99) DIV 100 + 1 THEN {2**63 - 1}L ELSE element_at(single, -1) END"
    ).alias("end"))
    differing = F.expr("""
        size(filter(x.single, k -> k <= least(x.end, y.end))) + size(filter(y.single, k -> k <= least(x.end, y.end)))
        - 2 * size(array_intersect(x.single, y.single))""")
    return (
        pairs.join(lists.alias("x"), F.col("a") == F.col("x.id")).join(lists.alias("y"), F.col("b") == F.col("y.id"))
        .filter(differing * (100 + percent) <= (100 - percent) * (F.col("x.n") + F.col("y.n"))).select("a", "b")
    )


def common_candidates(classes: DataFrame) -> DataFrame:
    """Pairs that connect all documents with the same pair of common shingles.

    The holders of a pair are dealt into parts, so that those of a very common
    one are spread over several tasks. Each is linked to the first of its part,
    and the first of each part to the first of all.
    """
    keys = classes.select("id", F.explode("pairs").alias("key")).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(HOLDER_PARTS)))
    in_part = keys.withColumn("a", F.min("id").over(Window.partitionBy("key", "part")))
    firsts = in_part.filter("a = id").select("key", "id").withColumn("a", F.min("id").over(Window.partitionBy("key")))
    return in_part.select("a", "id").unionByName(firsts.select("a", "id")).filter("a <> id").select("a", F.col("id").alias("b")).distinct()


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right.

    Shingles that many sets hold are counted by matrix products, a few thousand
    at a time; the others through the lists of sets that hold each shingle.
    """
    n, m = len(left), len(right)
    sizes, others = np.array([len(s) for s in left]), np.array([len(s) for s in right])
    found, tokens = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    a, b = tokens[: sizes.sum()], tokens[sizes.sum() :]
    rows, columns = np.repeat(np.arange(n), sizes), np.repeat(np.arange(m), others)
    held = np.bincount(a, minlength=len(found)) * np.bincount(b, minlength=len(found))
    often = 64 * held >= max(1, n * m)
    place = np.where(often, np.cumsum(often) - 1, -1)
    shared = np.zeros((n, m))
    for start in range(0, int(often.sum()), 4096):
        def block(of: np.ndarray, holders: np.ndarray, count: int, start: int = start) -> np.ndarray:
            here = (place[of] >= start) & (place[of] < start + 4096)
            matrix = np.zeros((count, min(4096, int(often.sum()) - start)), dtype=np.float32)
            matrix[holders[here], place[of[here]] - start] = 1
            return matrix

        shared += block(a, rows, n) @ block(b, columns, m).T

    seldom = (held > 0) & ~often
    if seldom.any():
        kept = seldom[b]
        order = np.argsort(b[kept], kind="stable")
        holders, counts = columns[kept][order], np.bincount(b[kept], minlength=len(found))
        first, ends = np.cumsum(counts) - counts, np.cumsum(sizes)
        for one in range(n):
            mine = a[ends[one] - sizes[one] : ends[one]]
            mine = mine[seldom[mine]]
            spans = counts[mine]
            at = np.repeat(first[mine] - (np.cumsum(spans) - spans), spans) + np.arange(spans.sum())
            shared[one] += np.bincount(holders[at], minlength=m)
    return shared


def linked_sets(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each set on the left links with each on the right."""
    shared = overlaps(left, right)
    total = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])
    return (shared > 0) & (100 * shared >= percent * (total - shared))


def first_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that a chain of links leads to."""
    label = np.full(len(linked), -1)
    for start in range(len(linked)):
        front = np.array([start]) if label[start] < 0 else np.empty(0, dtype=np.int64)
        while len(front):
            label[front] = start
            front = np.flatnonzero(linked[front].any(axis=0) & (label < 0))
    return label


def group_links(texts: DataFrame, groups: DataFrame, width: int, percent: int, most: int = 2000) -> DataFrame:
    """All links among the members of each candidate group (``id``, ``component``), counted.

    Rows have a member ``a``, one ``b`` that a chain of links leads to, and
    ``links``, how many documents ``a`` links with. A member stands for as many
    documents as its column ``copies`` says, or for one without that column. A
    group above ``most`` members is dealt into parts. Each task compares one
    part with itself or with one other, so that every pair meets exactly once
    and no task holds a whole group; the ``links`` of a member then add up.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / most).cast("int").alias("parts"))
    dealt = (
        groups.join(sizes, "component").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .select(
            "id", "component", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"),
            (F.col("part") > F.col("other")).alias("second"),
            (F.col("copies") if "copies" in groups.columns else F.lit(1)).cast("long").alias("copies"),
        )
    )
    hashes = WordHashes()

    def work(table: pa.Table) -> pa.Table:
        ids, second = table.column("id").to_numpy(), table.column("second").to_numpy()
        order = np.lexsort((ids, second))
        texts, n = table.column("__text"), int((~second).sum())
        sets = [shingle_set((texts[int(k)].as_py() or "").encode(), width, hashes) for k in order]
        linked = np.zeros((len(sets), len(sets)), dtype=bool)
        if table.column("p")[0] == table.column("q")[0]:
            linked[:] = linked_sets(sets, sets, percent)
            np.fill_diagonal(linked, False)
        elif 0 < n < len(sets):
            linked[:n, n:] = linked_sets(sets[:n], sets[n:], percent)
            linked[n:, :n] = linked[:n, n:].T
        copies = table.column("copies").to_numpy()[order].astype(np.float64)
        links = np.array([copies[row].sum() for row in linked]).astype(np.int64)
        some = links > 0
        return pa.table({"a": ids[order][some], "b": ids[order][first_reached(linked)][some], "links": links[some]})

    members = texts.withColumnRenamed("__id", "id").join(dealt, "id")
    members = members.select("component", "p", "q", "id", "second", "copies", "__text")
    return members.groupBy("component", "p", "q").applyInArrow(work, "a long, b long, links long")


def group_near_copies(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``n_links``.

    Two documents link when their sets of distinct ``width``-word shingles
    (A-Z lower-cased) overlap by ``percent`` of their union or more. The
    component is the smallest id that a chain of links reaches, and ``n_links``
    counts the other documents that a document links with. Equal sets become
    one class first. Classes that share an index key are candidates; in groups
    of candidates all pairs are then compared on their full sets.

    A document without words links with nothing. Rows that share an id are one
    document with the first of their texts in order; each row is returned. Rows
    with a null id count as one document before all others. An empty table
    gives an empty result. Other columns are not returned.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("__id"), F.col(text_col).alias("__text"))
    common = common_shingles(texts, width, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shared = spark.sparkContext.broadcast(common)

    folder = new_run_folder(spark, "near-copies")
    index = map_pieces(texts, "__text", _index(width, percent, lambda: shared.value), "id long, n long, class binary, single array<long>, pairs array<long>")
    index.write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    first = index.groupBy("class").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    members = index.select("id", "n", "class").join(first, "class").select("id", "n", "first", "copies")
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    firsts = members.filter("id = first").select("id", "copies").dropDuplicates(["id"])
    classes = index.join(firsts.select("id"), "id").dropDuplicates(["id"]).drop("class")
    candidates = rare_candidates(classes, percent).unionByName(common_candidates(classes))
    groups = connected_components(candidates)
    possible = mark_possible(texts, groups, "__id", "possible").filter("possible").drop("possible")
    group_links(possible.dropDuplicates(["__id"]), groups.join(firsts, "id"), width, percent).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    counted = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    components = connected_components(links).join(counted, "id")
    return members.join(components.withColumnRenamed("id", "first"), "first", "left").select(
        F.when(F.col("id") > -(1 << 63), F.col("id")).alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component", "first").alias("component_id"),
        F.when(F.col("n") > 0, F.col("copies") - 1 + F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"),
    )


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of every group of near copies, once.

    Rows are told apart by id and text. Different texts that share an id, or
    have none, are therefore only dropped as near copies. A null id comes first.
    """
    rows = docs.withColumn("__row", F.xxhash64(F.col(id_col), F.lit("|"), F.col(text_col)))
    groups = group_near_copies(rows, width, percent, "__row", text_col).select("__row", "component_id").distinct()
    own = F.struct(F.col(id_col).alias("id"), F.col("__row").alias("first"))
    least = rows.select("__row", own.alias("own")).join(groups, "__row").groupBy("component_id").agg(F.min("own").alias("own"))
    return rows.join(least.select(F.col("own.first").alias("__row")), "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
