"""Format conversations for training, with a template that can be read back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import let

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"

#: What follows an opening bracket in this template's markers and in those of other common chat templates.
_TAILS = r"(\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    """Put a backslash into every control string, after its opening bracket.

    Control strings that already hold backslashes there get one more, so that
    ``unescape`` gives back exactly the same text.
    """
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAILS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAILS, "$1$2$3")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` and ``formatted``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    sorted by turn, then role, then text. Adjacent turns of one role share one
    header; a marker keeps their texts apart. ``segments`` are the pieces of
    ``formatted`` in order, with ``loss`` true for the texts to train on.

    Null roles and texts are empty, null turns come first, repeated rows stay.
    A null conv_id is a conversation of its own. An empty table gives an empty
    result. Other columns are ignored.
    """
    said = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))

    def merged(said: Column) -> Column:
        """Runs of turns by one role, as their role and their texts."""
        ends = F.filter(
            F.sequence(F.lit(1), F.size(said)),
            lambda i: (i == F.size(said)) | (F.get(said, i)["role"] != F.get(said, i - 1)["role"]),
        )
        return let(ends, lambda ends: F.transform(ends, lambda end, k: let(
            F.when(k == 0, 0).otherwise(F.get(ends, k - 1)),
            lambda start: F.struct(
                F.get(said, start)["role"].alias("role"),
                F.transform(F.slice(said, start + 1, end - start), lambda s: s["text"]).alias("texts"),
            ),
        )))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def pieces(run: Column) -> Column:
        head = F.concat(F.lit(START), escape(run["role"]), F.lit(TEXT))
        texts = F.flatten(F.transform(run["texts"], lambda text, k: F.array(
            segment(F.when(k == 0, head).otherwise(F.lit(NEXT)), F.lit(False)),
            segment(escape(text), run["role"] == trained_role),
        )))
        return F.concat(texts, F.array(segment(F.lit(END), F.lit(False))))

    segments = let(F.col("said"), lambda said: F.flatten(F.transform(merged(said), pieces)))
    return talks.select("conv_id", segments.alias("segments")).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation holds, one by one."""
    def run(block: Column) -> Column:
        texts = F.split(F.regexp_replace(F.get(block, F.lit(1)), r"<\|end\|>$", ""), r"<\|next\|>")
        return F.transform(texts, lambda text: F.struct(
            unescape(F.get(block, F.lit(0))).alias("role"), unescape(text).alias("text")
        ))

    blocks = F.split(formatted, r"<\|start\|>")
    return let(blocks, lambda b: F.flatten(F.transform(
        F.slice(b, 2, F.size(b) - 1), lambda x: let(F.split(x, r"<\|text\|>"), run)
    )))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what each formatted conversation says, read back from the output itself."""
    trained = F.array_join(F.transform(
        F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])
    ), "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), trained.alias("trained"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
