"""Named jobs over the text tables: each takes the session and the folder that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    decontaminate, divergence, likelihood, mixing, near_copies, quality, repeats, secret_scan, sharding, simhash, vector_codes, warc,
)
from starmart.session import new_run_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    docs = _table(spark, root, "documents").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return sharding.assign_shards(docs, n_shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    mixed = mixing.mix_sources(_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages with each payload stored once, then read every record back."""
    archive = warc.write_archive(_table(spark, root, "pages"), new_run_folder(spark, "page-archive"))
    return warc.record_summary(spark, archive)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens.

    Three kinds are counted and digested on their own, so that their results
    stay comparable when rules are added.
    """
    found = secret_scan.find_secrets(_table(spark, root, "documents").select("doc_id", "text"))
    counted = ("assign", "access", "hex")
    counts = [F.size(secret_scan.of_kind("secrets", kind)).cast("long").alias(f"n_{kind}") for kind in counted]
    basic = secret_scan.of_kind("secrets", *counted)
    return found.select(
        "doc_id", *counts, F.sha2(secret_scan.span_list(basic), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether to keep it."""
    return quality.judge(_table(spark, root, "documents").select("doc_id", "text", "lang")).drop("text", "lang")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, _table(spark, root, "benchmark"))
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end_word"] - p["first_word"])
    items = F.array_join(F.sort_array(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of the text that stays."""
    kept = repeats.remove_repeats(_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to, by four-word shingles and a Jaccard index of 0.85."""
    return near_copies.group_near_copies(_table(spark, root, "documents").select("doc_id", "text"), width=4, percent=85)


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How well a language model trained on all documents predicts each document's words from both sides."""
    return likelihood.score(_table(spark, root, "documents").select("doc_id", "text"))


def vector_compression(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings as codes of eight bytes, with the error of each vector and of its label."""
    found = vector_codes.compress(_table(spark, root, "embeddings"))
    errors = found.codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    codes = found.codes.join(errors.withColumnRenamed("label", "of"), F.col("label").eqNullSafe(F.col("of")))
    return codes.select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(found.digest()).alias("codebooks_sha256")
    )


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the word use of each source is from the others of its language, and the words it overuses."""
    return divergence.audit_sources(_table(spark, root, "documents").select("text", "lang", "source"))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the group of those that differ in three bits or fewer."""
    return simhash.group_near_copies(_table(spark, root, "documents").select("doc_id", "text"))
