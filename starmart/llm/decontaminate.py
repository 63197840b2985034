"""Find and remove benchmark passages in training documents."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.fm_index import FmIndex
from starmart.llm.pieces import column, extended, extended_schema, map_pieces, utf8_texts
from starmart.llm.text import let

#: Runs of letters, digits and non-ASCII characters. A text is lower-cased in A-Z first.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_WORD_IN_TEXT = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")

_PASSAGE = pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
_FOUND = {"n_words": pa.int64(), "passages": pa.list_(_PASSAGE), "item_ids": pa.list_(pa.int64())}
_FOUND_DDL = "n_words long, passages array<struct<first_word:int,end_word:int,start:int,end:int>>, item_ids array<long>"


def phrases_of(benchmark: DataFrame, window: int) -> DataFrame:
    """Every distinct pair of item and phrase: all ``window``-word runs, or the whole item if it is shorter."""
    def work(piece: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        items, phrases = [], []
        for item, text in zip(column(piece, "item_id").to_pylist(), utf8_texts(piece, "text")):
            words = WORD.findall(text.lower())
            for start in range(max(1, len(words) - window + 1) if words else 0):
                items.append(item)
                phrases.append(b" ".join(words[start : start + window]).decode())
        yield pa.RecordBatch.from_pydict({"item_id": pa.array(items, pa.int64()), "phrase": pa.array(phrases, pa.string())})

    rows = benchmark.select(F.col("item_id").cast("long"), "text")
    return map_pieces(rows, "text", work, "item_id long, phrase string").distinct()


class PhraseSearch:
    """One block of benchmark phrases, searched in the documents of each piece by an index of that piece."""

    def __init__(self, pairs: list[tuple[int | None, str]]) -> None:
        self.items: dict[bytes, list[int]] = {}
        for item, phrase in pairs:
            self.items.setdefault(phrase.encode(), []).extend([] if item is None else [item])
        self.phrases = list(self.items)
        self.numbers: dict[bytes, int] = {}
        by_length: dict[int, list[int]] = {}
        numbered = []
        for k, phrase in enumerate(self.phrases):
            numbered.append([self.numbers.setdefault(w, len(self.numbers) + 1) for w in phrase.split(b" ")])
            by_length.setdefault(len(numbered[-1]), []).append(k)
        self.by_length = {n: (np.array(ks), np.array([numbered[k] for k in ks])) for n, ks in by_length.items()}

    def _index_text(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The passages that can hold a phrase, each ended by 0, and where their words were.

        A word that no phrase has ends a passage; passages shorter than the
        shortest phrase are left out. Nothing that could match is lost.
        """
        ends = np.flatnonzero(symbols == 0)
        starts = np.concatenate([[0], ends[:-1] + 1])
        long_enough = ends - starts >= min(self.by_length)
        lengths = (ends - starts + 1)[long_enough]
        before = np.cumsum(lengths) - lengths
        places = np.repeat(starts[long_enough] - before, lengths) + np.arange(lengths.sum())
        return symbols[places], places

    def occurrences(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position, length and phrase of every occurrence in ``symbols``, which ends with 0."""
        text, places = self._index_text(symbols) if self.by_length else (symbols[:0], symbols[:0])
        if not len(text):
            return (np.empty(0, dtype=np.int64),) * 3
        index, found = FmIndex(text), []
        for length, (numbers, phrases) in self.by_length.items():
            low, high = index.search(phrases)
            counts = high - low
            rows = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            found.append((places[index.locate(rows)], np.full(len(rows), length), np.repeat(numbers, counts)))
        return tuple(np.concatenate(parts) for parts in zip(*found))

    def __call__(self, piece: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        number, symbols, starts = self.numbers.get, [], [0]
        for text in utf8_texts(piece, "text"):
            words = WORD.findall(text.lower())
            symbols.append(np.fromiter((number(w, 0) for w in words), dtype=np.int64, count=len(words)))
            symbols.append(np.zeros(1, dtype=np.int64))
            starts.append(starts[-1] + len(words) + 1)
        at, length, phrase = self.occurrences(np.concatenate(symbols))
        starts = np.array(starts)
        doc = np.searchsorted(starts, at, side="right") - 1

        passages, items = column(piece, "passages").to_pylist(), column(piece, "item_ids").to_pylist()
        texts = column(piece, "text")
        for row in np.unique(doc):
            mine = doc == row
            covered = np.zeros(starts[row + 1] - starts[row] + 1, dtype=np.int64)
            np.add.at(covered, at[mine] - starts[row], 1)
            np.add.at(covered, at[mine] - starts[row] + length[mine], -1)
            for earlier in passages[row]:
                covered[earlier["first_word"]] += 1
                covered[earlier["end_word"]] -= 1
            edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(covered) > 0, [0]]).astype(np.int8)))
            spots = [m.span() for m in _WORD_IN_TEXT.finditer(texts[int(row)].as_py())]
            passages[row] = [
                {"first_word": a, "end_word": b, "start": spots[a][0], "end": spots[b - 1][1]}
                for a, b in edges.reshape(-1, 2).tolist()
            ]
            items[row] = sorted({i for p in np.unique(phrase[mine]) for i in self.items[self.phrases[p]]} | set(items[row]))

        new = {"n_words": np.diff(starts) - 1, "passages": passages, "item_ids": items}
        yield extended(piece, {name: pa.array(new[name], kind) for name, kind in _FOUND.items()})


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block: int = 200_000) -> DataFrame:
    """Add ``n_words``, ``passages`` and ``item_ids`` to every document.

    A passage is a maximal run of words covered by benchmark phrases; it
    carries its word and code-point range. ``item_ids`` lists the benchmark
    items whose phrases occur. Each task builds an FM-index over a few
    megabytes of its documents at a time and looks up all phrases in it.
    Phrases go to the tasks in blocks of about ``block`` pairs of item and
    phrase, so that the size of a broadcast does not grow with the benchmark.

    A null text has no words; an item without words has no phrases. Items with
    a null id are searched, but not listed. Repeated rows and items stay and
    change nothing. Either table may be empty. Existing columns named like the
    new ones are replaced.
    """
    schema = extended_schema(docs, _FOUND_DDL)
    found = docs.drop(*_FOUND).select("*", *[
        (F.lit(0) if field.name == "n_words" else F.array()).cast(field.dataType).alias(field.name) for field in schema.fields[-len(_FOUND):]
    ])
    pairs = phrases_of(benchmark, window)
    n_blocks = max(1, -(-pairs.count() // block))
    numbered = pairs.withColumn("block", F.pmod(F.xxhash64("item_id", "phrase"), F.lit(n_blocks)))
    for k in range(n_blocks):
        here = [(r["item_id"], r["phrase"]) for r in numbered.filter(F.col("block") == k).collect()]
        found = map_pieces(found, "text", _searching(docs, here), schema)
    return found


def _searching(docs: DataFrame, pairs: list[tuple[int | None, str]]) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    """A function for tasks that searches these phrases; each task prepares them once."""
    shared, ready = docs.sparkSession.sparkContext.broadcast(pairs), []

    def search(piece: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if not ready:
            ready.append(PhraseSearch(shared.value))
        return ready[0](piece)

    return search


def without_passages(text: Column, passages: Column) -> Column:
    """The text with its passages cut out."""
    def kept(p: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.size(p)), lambda k: let(
            F.coalesce(F.get(p, k - 1)["end"], F.lit(0)),
            lambda start: F.substr(text, start + 1, F.coalesce(F.get(p, k)["start"], F.length(text)) - start),
        ))
        return F.array_join(parts, "")

    return F.when(F.size(passages) > 0, let(passages, kept)).otherwise(text)


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without their benchmark passages; one that was nothing else is dropped."""
    found = find_passages(docs, benchmark, window)
    covered = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end_word"] - p["first_word"])
    rest = found.filter((F.size("passages") == 0) | (covered < F.col("n_words")))
    return rest.withColumn("text", without_passages(F.col("text"), F.col("passages"))).select(*docs.columns)
