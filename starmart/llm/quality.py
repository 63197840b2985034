"""Quality rules for documents: repetition, and how far a text is from its language's usual make-up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text import SPACE, let, other_columns, words
from starmart.session import new_run_folder

SYMBOLS = r"[#*$%&|<>]+"

#: Character classes in the order in which they are taken out of a text; what is left is punctuation.
CLASSES = (r"[a-z]+", r"[A-Z]+", r"[0-9]+", r"[\p{L}\p{M}]+", SYMBOLS)


def class_counts(solid: Column) -> Column:
    """Characters per class of a text without white space, as an array of longs.

    Each class is removed before the next is counted, so later patterns only
    see the few characters that are left.
    """
    def counted(rest: Column, patterns: tuple[str, ...], counts: list[Column]) -> Column:
        if not patterns:
            return F.array(*counts, F.length(rest).cast("long"))
        return let(F.regexp_replace(rest, patterns[0], ""), lambda less: counted(
            less, patterns[1:], [*counts, (F.length(rest) - F.length(less)).cast("long")]
        ))

    return let(solid, lambda s: counted(s, CLASSES, []))


def repeated_words(tokens: Column, window: int = 8) -> Column:
    """Words of a text that lie in a ``window``-word sequence found twice or more in it."""
    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - window)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))

    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(r: Column) -> Column:
            def same(k: Column, other: Column) -> Column:
                return F.coalesce(F.get(r, k)["h"] == F.get(r, other)["h"], F.lit(False))

            return F.sort_array(F.transform(
                F.filter(F.sequence(F.lit(0), F.size(r) - 1), lambda k: same(k, k - 1) | same(k, k + 1)),
                lambda k: F.get(r, k)["i"],
            ))

        def reach(at: Column) -> Column:
            steps = F.transform(at, lambda p, k: F.least(F.lit(window), F.coalesce(F.get(at, k + 1) - p, F.lit(window))))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return let(let(ranked, repeats), reach)

    def total(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes))

    return let(tokens, lambda w: F.when(F.size(w) <= window, 0).otherwise(let(hashed(w), total))).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def _divergence(p: Column, q: Column) -> Column:
    """One bin's part of the Jensen-Shannon divergence in bits."""
    middle = (p + q) / 2
    return F.when(p > 0, p * F.log2(p / middle) / 2).otherwise(0.0) + F.when(q > 0, q * F.log2(q / middle) / 2).otherwise(0.0)


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms given as arrays of shares: 0 if equal, 1 if disjoint."""
    parts = F.zip_with(p, q, _divergence)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)))


def _shares(counts: Column) -> Column:
    return let(counts, lambda c: let(
        F.aggregate(c, F.lit(0).cast("long"), lambda a, b: a + b),
        lambda total: F.transform(c, lambda x: F.when(total > 0, x / total).otherwise(0.0)),
    ))


def word_counts(tokens: Column, common: Column) -> Column:
    """How often each of the ``common`` words occurs in a text, and last the number of all other words."""
    def with_rest(counts: Column, n: Column) -> Column:
        known = F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
        return F.concat(counts, F.array(n - known))

    return let(tokens, lambda w: let(
        F.transform(common, lambda c: (F.size(w) - F.size(F.array_remove(w, c))).cast("long")),
        lambda counts: with_rest(counts, F.size(w).cast("long")),
    ))


def language_references(docs: DataFrame, n_common: int) -> DataFrame:
    """Per language: shares of the character classes, its most common words and their shares, over all texts.

    ``docs`` has ``lang`` and ``text``. Documents without a language form one of their own.
    """
    texts = docs.select("lang", F.coalesce("text", F.lit("")).alias("text"))
    kinds = texts.withColumn("c", class_counts(F.regexp_replace("text", SPACE, ""))).groupBy("lang").agg(
        F.array(*[F.sum(F.get("c", F.lit(k))) for k in range(len(CLASSES) + 1)]).alias("classes")
    )
    counts = texts.select("lang", F.explode(words(F.col("text"))).alias("word")).groupBy("lang", "word").count()
    totals = counts.groupBy("lang").agg(F.sum("count").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = (
        counts.withColumn("rank", F.row_number().over(by_count)).filter(F.col("rank") <= n_common)
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("top"))
    )
    known = F.aggregate("top", F.lit(0).cast("long"), lambda a, t: a + t["count"])
    return (
        kinds.alias("k")
        .join(totals.alias("n"), F.col("k.lang").eqNullSafe(F.col("n.lang")))
        .join(top.alias("t"), F.col("k.lang").eqNullSafe(F.col("t.lang")))
        .select(
            F.col("k.lang").alias("ref_lang"), _shares(F.col("classes")).alias("ref_classes"),
            F.transform("top", lambda t: t["word"]).alias("ref_words"),
            _shares(F.concat(F.transform("top", lambda t: t["count"]), F.array(F.col("n.n") - known))).alias("ref_shares"),
        )
    )


def judge(
    docs: DataFrame,
    n_common: int = 20,
    most_class_distance: float = 0.3,
    most_word_distance: float = 0.4,
    least_chars: int = 400,
    least_words: int = 100,
) -> DataFrame:
    """Add quality measures and the verdict ``kept`` to every row.

    A document fails the basic rules (``base_failed``) with fewer than 20
    words or with over 30% of them in repeated 8-word sequences. The others
    are compared with their language: the Jensen-Shannon distance of the
    shares of character classes, for texts of ``least_chars`` solid characters
    or more, and of the shares of common words, for texts of ``least_words``
    words or more. Shorter texts are too noisy to judge that way and pass.
    The references are counted over all documents of a language.

    A null or empty text has no words and is not kept. Documents without a
    language are compared with each other. Repeated rows stay. An empty table
    gives an empty result. Existing columns named like the new ones are
    replaced.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "class_distance", "word_distance", "kept"]
    folder = new_run_folder(docs.sparkSession, "language-references")
    language_references(docs, n_common).write.parquet(folder)
    references = docs.sparkSession.read.parquet(folder)

    text = F.coalesce("text", F.lit(""))

    def measures(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"),
            word_counts(w, F.col("ref_words")).alias("common"),
        )

    judged = (
        docs.join(references, F.col("lang").eqNullSafe(F.col("ref_lang")), "left")
        .withColumn("__classes", class_counts(F.regexp_replace(text, SPACE, "")))
        .withColumn("__words", let(words(text), measures))
        .withColumns({
            "n_words": F.col("__words.n_words"),
            "word_chars": F.aggregate("__classes", F.lit(0).cast("long"), lambda a, b: a + b),
            "n_symbols": F.get("__classes", F.lit(CLASSES.index(SYMBOLS))),
            "n_dup_lines": repeated_lines(text),
            "n_repeat_words": F.col("__words.n_repeat_words"),
            "class_distance": js_distance(_shares(F.col("__classes")), F.col("ref_classes")),
            "word_distance": js_distance(_shares(F.col("__words.common")), F.col("ref_shares")),
        })
    )
    few = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    odd = (F.col("word_chars") >= least_chars) & (F.col("class_distance") > most_class_distance)
    odd |= (F.col("n_words") >= least_words) & (F.col("word_distance") > most_word_distance)
    return judged.withColumn("base_failed", few).withColumn("kept", ~few & ~F.coalesce(odd, F.lit(False))).select(
        *other_columns(docs, new), *new
    )
