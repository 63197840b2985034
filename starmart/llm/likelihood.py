"""Score texts by how well a small language model predicts each word from both sides."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.pieces import column, extended, extended_schema, map_pieces, pieces, utf8_texts
from starmart.session import new_run_folder

#: Words before and after the hidden one that the model sees.
SIDES = (-2, -1, 1, 2)
REACH = max(SIDES)
#: Words in a class. The last class has hashed groups of all words outside the vocabulary.
CLASS_SIZE = 32
#: Bound of output weights. With 17 inputs of at most 1, exponentials then fit single precision.
LARGEST = 5.0
#: Words outside the vocabulary whose counts every task holds, and the bytes such a word has at most.
FREQUENT = 1 << 17
LONGEST = 256


class WindowNetwork:
    """Embeddings of the words on both sides, weighted by side, summed and squashed, predict the word between them.

    The prediction has two steps, the class of the word and the word within its
    class, so that its cost grows with the root of the vocabulary. Words have
    numbers from 1; number 0 stands outside the text.
    """

    def __init__(self, n_classes: int, width: int = 16, seed: int = 5) -> None:
        random = np.random.default_rng(seed)
        shapes = [(n_classes * CLASS_SIZE + 1, width), (len(SIDES), width), (1, width + 1, n_classes), (n_classes, width + 1, CLASS_SIZE)]
        self.values = [random.normal(0, 0.3, shapes[0]), random.normal(0, 1, shapes[1]), np.zeros(shapes[2]), np.zeros(shapes[3])]
        self.values = [v.astype(np.float32) for v in self.values]
        self.steps = [np.full((*v.shape[:1], *(1 for _ in v.shape[1:])), 1e-4, dtype=np.float32) for v in self.values]

    def parameters(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.values])

    def load(self, parameters: np.ndarray) -> WindowNetwork:
        ends = np.cumsum([v.size for v in self.values])
        self.values = [p.reshape(v.shape).astype(np.float32) for p, v in zip(np.split(parameters, ends[:-1]), self.values)]
        return self

    def _hidden(self, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The embeddings of a stretch of text, and the hidden layer of each word but the outer ones; its last unit is 1."""
        seen, n = self.values[0].take(line, axis=0), len(line) - 2 * REACH
        hidden = np.ones((n, seen.shape[1] + 1), dtype=np.float32)
        hidden[:, :-1] = np.tanh(sum(weights * seen[REACH + side : REACH + side + n] for side, weights in zip(SIDES, self.values[1])))
        return seen, hidden

    def _choices(self, hidden: np.ndarray, words: np.ndarray) -> Iterator[tuple[np.ndarray | slice, np.ndarray, np.ndarray, int, int]]:
        """Each choice that the words take part in: the rows, the logits, the right answers, and the weights used."""
        classes, places = np.divmod(words - 1, CLASS_SIZE)
        yield slice(None), hidden @ self.values[2][0], classes, 2, 0
        order = np.argsort(classes.astype(np.int16), kind="stable")
        ends = np.cumsum(np.bincount(classes))
        for k in np.flatnonzero(np.diff(ends, prepend=0)):
            rows = order[ends[k - 1] if k else 0 : ends[k]]
            yield rows, hidden.take(rows, axis=0) @ self.values[3][k], places[rows], 3, int(k)

    def log_likelihood(self, line: np.ndarray, at_once: int = 8192) -> np.ndarray:
        """The log-probability of every word of a line that starts and ends outside a text; 0 between texts."""
        total = np.zeros(len(line))
        for start in range(REACH, len(line) - REACH, at_once):
            part = line[start - REACH : start + at_once + REACH]
            own = REACH + np.flatnonzero(part[REACH:-REACH])
            hidden, found = self._hidden(part)[1][own - REACH], np.zeros(len(own))
            for rows, logits, answers, *_ in self._choices(hidden, part[own]):
                right = logits[np.arange(len(answers)), answers]
                found[rows] += right - np.log(np.exp(logits, out=logits) @ np.ones(logits.shape[1], dtype=np.float32))
            total[start - REACH + own] = found
        return total

    def _step(self, which: int, rows: np.ndarray | int, gradient: np.ndarray, rate: float) -> None:
        """Move weights against their gradient, less the more they have moved before."""
        moved = self.steps[which]
        moved[rows] += (gradient * gradient).mean(axis=tuple(range(gradient.ndim - self.values[which].ndim + 1, gradient.ndim)), keepdims=True)
        self.values[which][rows] -= rate * gradient / np.sqrt(moved[rows])

    def train(self, line: np.ndarray, rate: float = 0.15, at_once: int = 8192) -> None:
        """One pass of gradient steps over a line that starts and ends outside a text."""
        for start in range(REACH, len(line) - REACH, at_once):
            part = line[start - REACH : start + at_once + REACH]
            own = np.flatnonzero(part[REACH:-REACH])
            if not len(own):
                continue
            seen, hidden = self._hidden(part)
            known, back = hidden[own], np.zeros((len(own), hidden.shape[1]), dtype=np.float32)
            for rows, error, answers, which, k in self._choices(known, part[REACH + own]):
                np.exp(error, out=error)
                error *= (1 / (error @ np.ones(error.shape[1], dtype=np.float32)))[:, None]
                error[np.arange(len(answers)), answers] -= 1
                back[rows] += error @ self.values[which][k].T
                self._step(which, k, known[rows].T @ error, rate)
            inner = np.zeros((len(hidden), seen.shape[1]), dtype=np.float32)
            inner[own] = (back * (1 - known * known))[:, :-1]
            spread, n = np.zeros_like(seen), len(inner)
            weights = self.values[1].copy()
            for k, side in enumerate(SIDES):
                here = slice(REACH + side, REACH + side + n)
                spread[here] += weights[k] * inner
                self._step(1, k, np.einsum("ij,ij->j", seen[here], inner), rate)
            order = np.argsort(part.astype(np.int16) if len(self.values[0]) < 1 << 15 else part, kind="stable")
            numbers = part[order]
            starts = np.flatnonzero(np.diff(numbers, prepend=-1))
            self._step(0, numbers[starts], np.add.reduceat(spread.take(order, axis=0), starts, axis=0), rate)
            for outputs in self.values[2:]:
                np.clip(outputs, -LARGEST, LARGEST, out=outputs)


def group_of(word: bytes) -> int:
    """The hashed group, from 0, of a word outside the vocabulary."""
    return xxhash.xxh3_64_intdigest(word) % CLASS_SIZE


def word_counts(texts: DataFrame) -> DataFrame:
    """How often every word occurs in all texts (column ``__text``): ``word``, ``group``, ``count``."""
    def table(seen: Counter) -> pa.RecordBatch:
        columns = [pa.array(seen.keys(), pa.binary()), pa.array(map(group_of, seen), pa.int32()), pa.array(seen.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["word", "group", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for piece in pieces(batches, "__text"):
            for text in utf8_texts(piece, "__text"):
                seen.update(text.split())
            if len(seen) > 500_000:
                yield table(seen)
                seen.clear()
        yield table(seen)

    partial = texts.mapInArrow(count, "word binary, group int, count long")
    return partial.groupBy("word", "group").agg(F.sum("count").alias("count"))


def most_frequent(counts: DataFrame, n: int) -> list:
    """Rows of the most frequent words, at most ``n``.

    Counts are first put into narrow ranges, a few hundred in all, and only
    words of ranges that fit whole are collected. Where not even the highest
    range fits, as in a table of words that occur once each, there are none.
    """
    ranged = counts.filter(F.octet_length("word") <= LONGEST).withColumn("range", F.floor(F.log2("count") * 16).cast("int"))
    least, room = None, n
    for row in sorted(ranged.groupBy("range").count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["range"]
    if least is None:
        return []
    return sorted(ranged.filter(F.col("range") >= least).collect(), key=lambda r: (-r["count"], bytes(r["word"])))


class Vocabulary:
    """Numbers of all words, and the share that each word outside the vocabulary has in its hashed group.

    The most frequent words are looked up in memory. ``others`` has the shares
    of the rest, as logarithms, for a join, so that memory does not grow with
    the corpus.
    """

    def __init__(self, counts: DataFrame, n_known: int) -> None:
        top = most_frequent(counts, n_known + FREQUENT)
        known, rest = top[:n_known], top[n_known:]
        self.n_classes = -(-len(known) // CLASS_SIZE) + 1
        self.first_group = 1 + (self.n_classes - 1) * CLASS_SIZE
        totals = np.zeros(CLASS_SIZE)
        for row in counts.groupBy("group").agg(F.sum("count").alias("total")).collect():
            totals[row["group"]] = row["total"]
        for row in known:
            totals[row["group"]] -= row["count"]
        totals = np.log(np.maximum(totals, 1))
        self.words = [bytes(row["word"]) for row in top]
        groups = np.array([row["group"] for row in rest], dtype=np.int64)
        self.numbers = np.concatenate([np.arange(len(known)) + 1, self.first_group + groups]).astype(np.int32)
        self.shares = np.concatenate([np.zeros(len(known)), np.log([row["count"] for row in rest]) - totals[groups]])
        total = F.element_at(F.array(*[F.lit(float(t)) for t in totals]), F.col("group") + 1)
        self.others = counts.select("word", (F.log("count") - total).alias("share"))


def number_words(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``__text`` by the numbers of its words, the summed shares of frequent ones, and the words without a known share."""
    shared, ready = texts.sparkSession.sparkContext.broadcast((vocabulary.words, vocabulary.numbers, vocabulary.shares)), []
    first_group = vocabulary.first_group

    def work(piece: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words, numbers, shares = shared.value
        if not ready:
            ready.append({word: k for k, word in enumerate(words)})
        texts = [text.split() for text in utf8_texts(piece, "__text")]
        tokens = list(chain.from_iterable(texts))
        place = np.fromiter(map(ready[0].get, tokens, repeat(-1)), dtype=np.int64, count=len(tokens))
        unknown = np.flatnonzero(place < 0)
        others = [tokens[k] for k in unknown]
        found, share = np.append(numbers, 0)[place], np.append(shares, 0.0)[place]
        found[unknown] = first_group + np.fromiter(map(group_of, others), dtype=np.int32, count=len(others))
        ends = np.cumsum([0, *map(len, texts)])
        sums = np.concatenate([[0.0], np.cumsum(share)])[ends]
        offsets = np.searchsorted(unknown, ends)
        new = {
            "__numbers": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32())), "__share": pa.array(np.diff(sums)),
            "__others": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(others, pa.binary())),
        }
        yield extended(piece.drop_columns(["__text"]), new)

    return map_pieces(texts, "__text", work, extended_schema(texts.drop("__text"), "__numbers array<int>, __share double, __others array<binary>"))


def one_line(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All word numbers of a piece with zeros before, between and after its texts, and the places where texts start."""
    lists = column(piece, "__numbers")
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    starts = REACH + np.cumsum(sizes + REACH) - (sizes + REACH)
    line = np.zeros(int(sizes.sum()) + REACH * (len(sizes) + 1), dtype=np.int32)
    line[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())] = lists.flatten().to_numpy()
    return line, starts


def train(numbered: DataFrame, n_classes: int, rounds: int) -> np.ndarray:
    """Parameters trained on all texts (column ``__numbers``).

    In each round every task takes its own pass of gradient steps from the same
    start. Spark averages the results, weighted by words, first within as many
    parts as a shuffle has, so that only one set of parameters reaches the driver.
    """
    values = WindowNetwork(n_classes).parameters()
    for _ in range(rounds):
        start = numbered.sparkSession.sparkContext.broadcast(values)

        def fit(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            model, seen = WindowNetwork(n_classes).load(start.value), 0
            for piece in pieces(batches, "__numbers", 1 << 18):
                line, _ = one_line(piece)
                model.train(line)
                seen += int((line > 0).sum())
            if seen:
                yield pa.RecordBatch.from_pydict({"learnt": [model.parameters().tobytes()], "seen": [seen]})

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, seen = 0.0, 0
            for row in (row for batch in batches for row in batch.to_pylist()):
                total = total + np.frombuffer(row["learnt"], dtype=np.float32).astype(np.float64) * row["seen"]
                seen += row["seen"]
            if seen:
                yield pa.RecordBatch.from_pydict({"place": np.arange(len(total), dtype=np.int32), "total": total, "seen": np.full(len(total), seen)})

        learnt = numbered.select("__numbers").mapInArrow(fit, "learnt binary, seen long").repartition(F.xxhash64("learnt"))
        sums = learnt.mapInArrow(add, "place int, total double, seen long").groupBy("place").agg((F.sum("total") / F.sum("seen")).alias("value"))
        found = sums.toPandas()
        if len(found):
            values = np.zeros(len(values))
            values[found["place"].to_numpy()] = found["value"].to_numpy()
    return values


def score(docs: DataFrame, n_known: int = 31 * CLASS_SIZE, rounds: int = 2, text_col: str = "text") -> DataFrame:
    """Replace the text of every document by ``n_tokens``, ``log_likelihood`` and ``per_token``.

    The log-likelihood is the sum over all words of the log-probability of the
    word when it is hidden and two words on either side are seen. The model is
    trained on all documents. It tells the ``n_known`` most frequent words
    apart and puts all others into hashed groups; the probability of such a
    word is that of its group times the word's share of all words in it.

    A text without words, or null, scores 0 with a null mean. Repeated rows
    count as often as they occur. An empty table gives an empty result.
    Existing columns named like the new ones are replaced.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "likelihood")
    texts = docs.withColumn("__text", F.col(text_col)).drop(text_col, "n_tokens", "log_likelihood", "per_token")
    word_counts(texts.select("__text")).write.parquet(f"{folder}/words")
    vocabulary = Vocabulary(spark.read.parquet(f"{folder}/words"), n_known)
    number_words(texts.withColumn("__row", F.monotonically_increasing_id()), vocabulary).write.parquet(f"{folder}/numbered")
    numbered = spark.read.parquet(f"{folder}/numbered")
    n_classes = vocabulary.n_classes
    shared = spark.sparkContext.broadcast(train(numbered, n_classes, rounds))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = WindowNetwork(n_classes).load(shared.value)
        for piece in pieces(batches, "__numbers", 1 << 18):
            line, starts = one_line(piece)
            sizes = column(piece, "__numbers").value_lengths().cast(pa.int64())
            sums = np.concatenate([[0.0], np.cumsum(model.log_likelihood(line))])
            found = sums[starts + sizes.to_numpy(zero_copy_only=False)] - sums[starts] + column(piece, "__share").to_numpy()
            yield extended(piece.drop_columns(["__numbers", "__share"]), {"n_tokens": sizes, "log_likelihood": pa.array(found)})

    rest = numbered.select("__row", F.explode("__others").alias("word")).join(vocabulary.others, "word").groupBy("__row").agg(F.sum("share").alias("__rest"))
    lines = numbered.drop("__others")
    scored = lines.mapInArrow(work, extended_schema(lines.drop("__numbers", "__share"), "n_tokens long, log_likelihood double"))
    total = F.col("log_likelihood") + F.coalesce("__rest", F.lit(0.0))
    return (
        scored.join(rest, "__row", "left").withColumn("log_likelihood", total)
        .withColumn("per_token", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens"))).drop("__row", "__rest")
    )
