"""Find secrets in texts: a trigram index picks the texts that each rule has to search."""

from __future__ import annotations

import re._constants as kinds
import re._parser as regex_parser
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import let, other_columns, running_sums


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``shortest`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0


#: Kinds of secrets. Spans that start at one place are listed in this order.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    # To the end line, where one follows; the lines between may hold a few hyphens, as in names of ciphers.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*+(?:-[^-]++){0,8}+-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{15,}"),
)

#: Conjunction of disjunctions: a matching text holds a trigram of every clause.
Clauses = list[frozenset[str]]


def trigram_query(pattern: str, most_choices: int = 64) -> Clauses:
    """The trigrams that lower-cased text must hold to match ``pattern``; no clause if none is mandatory.

    A pattern is followed piece by piece, keeping the few strings that the
    pieces read so far can spell. Where a piece can spell too many strings or
    any number of characters, the strings so far become clauses.
    """
    clauses: Clauses = []

    def settle(strings: set[str]) -> None:
        for place in range(min(map(len, strings)) - 2):
            clauses.append(frozenset(s[place : place + 3] for s in strings))

    def spell(parts) -> set[str] | None:
        """All strings of a part that can only spell a few, else None."""
        strings = {""}
        for kind, value in parts:
            if kind is kinds.LITERAL:
                more = {chr(value).lower()}
            elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
                more = {chr(c).lower() for _, c in value}
            elif kind is kinds.SUBPATTERN:
                more = spell(value[3])
            elif kind is kinds.BRANCH:
                branches = [spell(branch) for branch in value[1]]
                more = None if None in branches else set().union(*branches)
            elif kind is kinds.MAX_REPEAT and value[1] == 1:
                more = spell(value[2])
                more = more and more | {""}
            else:
                more = None
            if more is None or len(strings) * len(more) > most_choices:
                return None
            strings = {a + b for a in strings for b in more}
        return strings

    run = {""}
    for part in regex_parser.parse(pattern):
        more = spell([part])
        if more is None or len(run) * len(more) > most_choices:
            settle(run)
            run = {""}
        else:
            run = {a + b for a in run for b in more}
    settle(run)
    return clauses


def of_kind(found: str, *kinds: str) -> Column:
    """The structs of an array column that belong to one of the kinds."""
    return F.filter(found, lambda x: x["kind"].isin(*kinds))


def trigram_postings(docs: DataFrame, trigrams: list[str], id_col: str, text_col: str) -> DataFrame:
    """The inverted index for the given trigrams: one row per trigram and text that holds it."""
    held = let(F.lower(text_col), lambda text: F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(text, t)))
    return docs.select(F.col(id_col).alias("__id"), F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...], id_col: str, text_col: str) -> DataFrame:
    """Per text, the kinds whose trigram query it meets (``__id``, ``__kinds``)."""
    clauses = [(r.kind, n, t) for r in rules for n, c in enumerate(trigram_query(r.pattern)) for t in sorted(c)]
    needed = {r.kind: len(trigram_query(r.pattern)) for r in rules}
    trigrams = sorted({t for _, _, t in clauses})
    asked_by = F.create_map(*[x for t in trigrams for x in (F.lit(t), F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(n).alias("clause")) for kind, n, u in clauses if u == t
    ]))])
    met = (
        trigram_postings(docs, trigrams, id_col, text_col)
        .select("__id", F.explode(F.element_at(asked_by, F.col("trigram"))).alias("asked"))
        .groupBy("__id").agg(F.collect_set("asked").alias("met"))
    )
    all_met = [F.when(F.size(of_kind("met", r.kind)) == needed[r.kind], F.lit(r.kind)) for r in rules if needed[r.kind]]
    return met.select("__id", F.array_compact(F.array(*all_met)).alias("__kinds")).filter(F.size("__kinds") > 0)


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's leftmost non-overlapping matches: structs of start, rank, end and kind.

    Starts and ends count code points; the end is exclusive. Spark has no
    function for match positions, so they are summed from the lengths of the
    matches and of the text between them.
    """
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def lengths(parts: Column) -> Column:
        return F.transform(parts, F.length)

    def located(m: Column) -> Column:
        ends = running_sums(F.transform(m["matches"], lambda length, k: F.get(m["gaps"], k) + length))
        spans = F.transform(ends, lambda end, k: F.struct(
            (end - F.get(m["matches"], k)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind")
        ))
        return F.filter(spans, lambda _, k: F.get(m["values"], k) >= rule.shortest) if rule.shortest else spans

    spans = let(F.struct(
        lengths(F.split(text, rule.pattern)).alias("gaps"),
        lengths(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))).alias("matches"),
        lengths(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))).alias("values"),
    ), located)
    return F.when(F.rlike(text, F.lit(rule.pattern)), spans).otherwise(none)


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``secrets``, the sorted array of spans (``start``, ``rank``, ``end``, ``kind``), to every row.

    A trigram index over all texts, intersected per rule, tells which texts a
    rule can match; only these are searched for it. Rules without mandatory
    trigrams search every text. The result is the same as searching every text
    for every rule.

    A null or empty text has no secrets. Repeated rows stay; rows that share an
    id share their candidates. An empty table gives an empty result. An
    existing ``secrets`` column is replaced.
    """
    indexed = {r.kind for r in rules if trigram_query(r.pattern)}
    found = candidates(docs, tuple(r for r in rules if r.kind in indexed), id_col, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    per_rule = [
        F.when(F.array_contains("__kinds", r.kind), rule_spans(text, r, rank)).otherwise(none)
        if r.kind in indexed else rule_spans(text, r, rank)
        for rank, r in enumerate(rules)
    ]
    return (
        docs.join(found, F.col(id_col).eqNullSafe(F.col("__id")), "left")
        .withColumn("secrets", F.sort_array(F.concat(*per_rule)))
        .select(*other_columns(docs, ["secrets"]), "secrets")
    )


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
