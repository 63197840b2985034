"""The named text jobs and the corpus pipeline over whole tables with odd rows, against plain Python answers."""

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from starmart.llm import decontaminate, near_copies, queries
from tests.llm import brute_force


@pytest.fixture(scope="module")
def texts(spark, odd):
    return [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def result(frame, *columns):
    return sorted(tuple(r) for r in frame.select(*columns).collect())


def test_near_copy_groups(spark, odd, texts):
    got = result(queries.near_copy_groups(spark, odd), "doc_id", "n_shingles", "component_id", "n_links")
    assert got == brute_force.components(texts, 4, 85)


def test_repeated_passages(spark, odd, texts):
    got = result(queries.repeated_passages(spark, odd), "doc_id", "n_words", "n_removed", "kept_sha256")
    assert got == [(*row[:3], digest(row[3])) for row in brute_force.repeats(sorted(texts), 13)]


def test_benchmark_passages(spark, odd, texts):
    items = [tuple(r) for r in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect()]
    want = []
    for key, text in texts:
        n_words, n_hit, found = brute_force.hits(text, items, 10)
        want.append((key, n_words, n_hit, len(found), digest(",".join(sorted(map(str, found)))), n_hit > 0))
    got = result(queries.benchmark_passages(spark, odd), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == sorted(want)


def secrets(text):
    """Spans of three kinds of secrets as (start, order of the kind, kind, end)."""
    rules = {
        "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+",
    }
    long_enough = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    return sorted(
        (m.start(), n, kind, m.end()) for n, (kind, rule) in enumerate(rules.items()) for m in re.finditer(rule, text or "") if long_enough[kind](m)
    )


def test_document_secrets(spark, odd, texts):
    want = []
    for key, text in texts:
        found = secrets(text)
        counts = Counter(kind for _, _, kind, _ in found)
        want.append((key, counts["assign"], counts["access"], counts["hex"], digest(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in found))))
    assert result(queries.document_secrets(spark, odd), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == sorted(want)


def test_page_archive(spark, odd):
    pages = sorted((r[0], (r[1] or "").encode()) for r in spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "html").collect())
    first = {}
    for key, payload in pages:
        first.setdefault(payload, key)
    want = [
        (key, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *(("response", None) if first[payload] == key else ("revisit", first[payload])))
        for key, payload in pages
    ]
    got = queries.page_archive(spark, odd).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == want


def assert_shards_are_whole(rows):
    """Rows of text, shard and slot: slots without gaps, and equal texts in one shard."""
    slots, homes = defaultdict(list), defaultdict(set)
    for text, shard, slot in rows:
        slots[shard].append(slot)
        homes[text].add(shard)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values()) and set(slots) <= set(range(24))
    assert all(len(found) == 1 for found in homes.values())


def test_document_shards(spark, odd, texts):
    found = {r.doc_id: r for r in queries.document_shards(spark, odd).collect()}
    assert {k: (r.size, r.text_crc32) for k, r in found.items()} == {k: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for k, t in texts}
    assert_shards_are_whole([(t or "", found[k].shard, found[k].slot) for k, t in texts])


def test_pipeline_keeps_clean_texts_once_and_in_shards(spark, odd, texts):
    final = corpus_pipeline.run(spark, odd).select("doc_id", "text", "shard", "slot").cache()
    rows = final.collect()
    assert rows and {r.doc_id for r in rows} <= {k for k, _ in texts}
    assert_shards_are_whole([(r.text, r.shard, r.slot) for r in rows])
    once = final.select("doc_id", "text").distinct()
    assert once.count() == len({r.doc_id for r in rows})
    benchmark = spark.read.parquet(f"{odd}/benchmark.parquet")
    assert decontaminate.find_passages(once, benchmark).filter("size(passages) > 0").count() == 0


def test_pipeline_stages_keep_the_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), odd).columns == docs.columns, name
    kept = corpus_pipeline.drop_near_copies(spark, docs, odd)
    groups = near_copies.group_near_copies(docs)
    assert kept.count() == groups.select("component_id").distinct().count()
