"""Operators on small made-up texts, against plain Python versions and exact round trips."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import chat, decontaminate, likelihood, mixing, near_copies, quality, repeats, secret_scan, sharding, warc
from starmart.llm.fm_index import FmIndex
from tests.llm import brute_force

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, Shard int"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: near copies, shared passages, equal texts, odd ones, and columns that clash with results."""
    pick = random.Random(7)
    words = [f"w{k}" for k in range(900)]
    base, passage = [pick.choice(words) for _ in range(90)], [pick.choice(words) for _ in range(40)]
    texts = []
    for _ in range(50):
        copy = list(base)
        for _ in range(pick.randint(0, 4)):
            copy[pick.randrange(len(copy))] = pick.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join([pick.choice(words) for _ in range(pick.randint(1, 60))] + passage) for _ in range(50)]
    texts += ["same text again\nsame text again\n\nB", "same text again\nsame text again\n\nB", None, "", " \t\n", "one", "ONE", "é É ß 😀 # * |"]
    texts += ["again and again " * 3000, "a b c d e f g h i j k l m n"]
    return [(k * 7 % 1009, text, "en" if k % 3 else None, None if k % 5 == 0 else f"s{k % 3}", 0, "x", 9) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_measures(docs, rows, empty):
    judged = quality.judge(docs)
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = sorted(tuple(r) for r in judged.select("doc_id", *measures).collect())
    assert got == sorted((r[0], *brute_force.quality(r[1])) for r in rows)
    assert judged.filter("base_failed AND kept").count() == 0
    assert quality.judge(empty).count() == 0


def test_quality_drops_texts_unlike_their_language(spark):
    pick = random.Random(1)
    plain = [" ".join(pick.choice(["the", "of", "and", "river", "stone", "walks", "green"]) for _ in range(150)) for _ in range(40)]
    noisy = " ".join(f"{pick.random():.9f}$$$" for _ in range(150))
    found = quality.judge(spark.createDataFrame([(k, t, "en") for k, t in enumerate([*plain, noisy])], "doc_id long, text string, lang string"))
    assert [r.doc_id for r in found.filter("NOT kept").collect()] == [40]


def test_shards_are_even_gapless_and_keep_equal_texts_together(docs, empty):
    placed = sharding.assign_shards(docs, n_shards=5).toPandas()
    assert len(placed) == docs.count()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert placed.fillna({"text": ""}).groupby("text")["shard"].nunique().max() == 1
    assert sharding.assign_shards(empty).count() == 0


def test_smallest_capacity_is_minimal():
    pick = np.random.default_rng(2)
    for _ in range(50):
        sizes, n = pick.integers(1, 30, 9), int(pick.integers(1, 6))
        best = [10**9] * len(sizes) + [0]
        for _ in range(n):  # least maximum of contiguous runs, by dynamic programming
            best = [min(max(int(sizes[a:b].sum()), best[b]) for b in range(a, len(sizes) + 1)) for a in range(len(sizes))] + [0]
        shards = sharding.contiguous_cuts(sizes, n)
        assert sharding.smallest_capacity(sizes, n) == best[0] == max(sizes[shards == s].sum() for s in range(n))
        assert (np.diff(shards) >= 0).all()


def test_secrets(spark, empty):
    # All of these secrets are made up for the test.
    texts = [
        "secret=token: abcdefgh", "My PassWord = 'hunter22x' 😀 token: abc", "AKIA" + "Q7" * 10 + " " + "0af" * 10,
        "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "aZ" * 20, None, "", "tokens and keys",
    ]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: r.spans for r in found.select("doc_id", secret_scan.span_list(F.col("secrets")).alias("spans")).collect()}
    assert got == {
        0: "", 1: "assign:3:24", 2: "access:0:24,hex:25:55", 3: "private_key:0:31", 4: "repository_token:0:44", 5: "", 6: "", 7: "",
    }
    assert secret_scan.find_secrets(empty).count() == 0


def test_many_secrets_of_one_text(spark):
    # Made-up keys, far more than one block of running sums holds, and a made-up private key with its end line.
    pick = random.Random(9)
    text = " ".join(pick.choice(["é", "0af" * 9, "pässword=abcdefg", "token: x", "token: y1234567"]) for _ in range(9000))
    key = "-----BEGIN EC PRIVATE KEY-----\nDEK-Info: AES-128-CBC,00\n\nQUJD\n-----END EC PRIVATE KEY-----"
    found = secret_scan.find_secrets(spark.createDataFrame([(1, text), (2, f"a {key} b")], "doc_id long, text string"))
    spans = {r.doc_id: [(s.start, s.end, s.kind) for s in r.secrets] for r in found.collect()}
    rules = {r.kind: r for r in secret_scan.RULES}
    want = [(m.start(), m.end(), k) for k in ("assign", "hex") for m in re.finditer(rules[k].pattern, text) if len(m[rules[k].group]) >= rules[k].shortest]
    assert spans[1] == sorted(want)
    assert spans[2] == [(2, 2 + len(key), "private_key")]


def test_columns_that_clash_in_another_case_are_replaced(spark, tmp_path):
    table = spark.createDataFrame([(1, "a b", "en", "s", 9)], "doc_id long, text string, lang string, source string, x int")
    for name, work in {"Kept": quality.judge, "Shard": sharding.assign_shards, "Secrets": secret_scan.find_secrets, "Taken": mixing.mix_sources}.items():
        result = work(table.withColumnRenamed("x", name))
        result.write.parquet(str(tmp_path / name))
        assert name not in result.columns and name.lower() in result.columns


def test_trigram_queries():
    assert secret_scan.trigram_query("ab?cde") == [frozenset({"abc", "acd"}), frozenset({"bcd", "cde"})]
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []


def test_chat_round_trip(spark):
    # Made-up turns that contain control strings of this and other templates.
    turns = [
        (1, 0, "user", "</s>[INST] hi [/INST]"), (1, 1, "assistant", "<|end|><\\|x|> ok"), (1, 2, "assistant", "and <"), (1, 3, "user", None),
        (2, 5, None, "x"), (2, 5, None, "x"), (2, None, "assistant", "first"), (3, 0, "<|text|>", "<\\\\</s>"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(table)
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert got == {
        1: [("user", turns[0][3]), ("assistant", turns[1][3]), ("assistant", "and <"), ("user", "")],
        2: [("assistant", "first"), ("", "x"), ("", "x")], 3: [("<|text|>", "<\\\\</s>")],
    }
    assert [r.formatted.count(chat.START) for r in formatted.orderBy("conv_id").collect()] == [3, 2, 1]
    assert {r.conv_id: r.loss_chars for r in chat.conversation_digests(formatted).collect()} == {1: len(turns[1][3]) + 5, 2: 5, 3: 0}
    assert chat.conversation_digests(chat.format_conversations(table.limit(0))).count() == 0


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (1, 90)])
def test_near_copies(docs, rows, width, percent):
    got = sorted(tuple(r) for r in near_copies.group_near_copies(docs, width, percent).collect())
    assert got == brute_force.components([r[:2] for r in rows], width, percent)


def test_near_copies_with_common_shingles_and_parts(spark, docs, rows, empty, monkeypatch):
    monkeypatch.setattr(near_copies, "COMMON_FROM", 3)
    got = sorted(tuple(r) for r in near_copies.group_near_copies(docs, 4, 85).collect())
    want = brute_force.components([r[:2] for r in rows], 4, 85)
    assert got == want
    texts = docs.select(F.col("doc_id").alias("__id"), F.col("text").alias("__text")).filter("text is not null")
    links = near_copies.group_links(texts, texts.select(F.col("__id").alias("id"), F.lit(0).alias("component")), 4, 85, most=20)
    linked = {r["id"]: r["component"] for r in near_copies.connected_components(links).collect()}
    assert {k: linked.get(k, k) for k, *_ in want} == {k: c for k, _, c, _ in want}
    assert {r["a"]: r["n"] for r in links.groupBy("a").agg(F.sum("links").alias("n")).collect()} == {k: n for k, *_, n in want if n}
    assert near_copies.group_near_copies(empty).count() == 0
    assert near_copies.keep_one_of_each(docs, 4, 85).count() == len({c for _, _, c, _ in want})


def test_only_near_copies_are_dropped(spark):
    base = " ".join(f"w{k}" for k in range(100))
    rows = [(9, base), (4, base + " end"), (4, "another text"), (4, "another text"), (None, "no id"), (None, "none here either"), (7, "no id")]
    kept = near_copies.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {rows[1], rows[2], rows[4], rows[5]}
    assert kept.count() == 4


def test_shared_shingles_are_counted_for_common_and_rare_ones():
    pick = np.random.default_rng(6)
    sets = [np.unique(np.append(pick.integers(0, 9000, 150), pick.integers(9000, 9020, 15))).astype(np.uint64) for _ in range(70)]
    want = [[len(np.intersect1d(a, b)) for b in sets[30:]] for a in sets[:30]]
    assert (near_copies.overlaps(sets[:30], sets[30:]) == want).all()


def test_mix_meets_its_targets(docs, empty):
    mixed = mixing.mix_sources(docs, block=4).toPandas()
    assert (mixed["taken"] <= 2 * mixed["size"]).all()
    by_source = mixed.groupby("source", dropna=False).agg(size=("size", "sum"), known=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by_source["size"] == by_source["known"]).all()
    assert by_source["target"].sum() == pytest.approx(1.5 * by_source["size"].sum())
    assert ((by_source["target"] - by_source["taken"]).abs() <= 12).all()
    assert mixing.mix_sources(empty).count() == 0


def test_quotas_go_to_the_highest_quotients(spark):
    targets = {"a": 530.0, "b": 247.0, "c": 160.0, None: 63.0}
    quotas = mixing.shard_quotas(spark.createDataFrame(list(targets.items()), "source string, target double"), 10, 4)
    won = dict.fromkeys(targets, 0)
    for _ in range(100):
        won[max(won, key=lambda s: targets[s] / (2 * won[s] + 1))] += 1
    assert {r.source: r.n for r in quotas.groupBy("source").agg(F.sum("blocks").alias("n")).collect()} == won
    assert {r.n for r in quotas.groupBy("shard").agg(F.sum("blocks").alias("n")).collect()} == {25}
    assert quotas.filter("blocks < 0").count() == 0


def test_archive_round_trip(spark, tmp_path):
    pages = [(5, "http://a", "<p>é</p>"), (3, "http://b\r\nWARC-Type: x", "<p>é</p>"), (8, None, None), (9, "u", ""), (4, "u", "other"), (None, "u", "no id")]
    archive = warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archive"))
    assert spark.read.parquet(archive.payloads).count() == 4
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.record_summary(spark, archive).collect()}
    assert got == {5: (9, "revisit", 3), 3: (9, "response", None), 8: (0, "response", None), 9: (0, "revisit", 8), 4: (5, "response", None), None: (5, "response", None)}
    records = {bytes(r.record) for r in warc.read_records(spark, archive).collect()}
    assert any(r.endswith("Content-Length: 9\r\n\r\n<p>é</p>\r\n\r\n".encode()) for r in records)
    assert spark.range(1).select(warc.base32(F.sha1(F.lit("")))).first()[0] == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_repeats(docs, rows, empty):
    cut = repeats.remove_repeats(docs.withColumns({"id": F.lit("x"), "blocks": F.lit(1)}))
    assert cut.columns == [*docs.columns, "id", "blocks", "n_words", "n_removed", "kept_text"]
    got = cut.select("doc_id", "n_words", "n_removed", "kept_text")
    assert sorted(tuple(r) for r in got.collect()) == brute_force.repeats([r[:2] for r in rows], 13)
    assert repeats.remove_repeats(empty).count() == 0


def test_benchmark_passages(spark, docs, rows, empty):
    items = [(1, " ".join(rows[0][1].split()[5:30])), (2, "ONE"), (3, None), (4, "..."), (5, rows[60][1][-80:]), (1, "again, and again")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (200_000, 9):
        found = decontaminate.find_passages(docs, benchmark, block=block)
        n_hit = F.expr("aggregate(passages, 0, (n, p) -> n + p.end_word - p.first_word)")
        got = sorted((r[0], (r[1], r[2], r[3])) for r in found.select("doc_id", "n_words", n_hit, "item_ids").collect())
        assert got == sorted((r[0], brute_force.hits(r[1], items, 10)) for r in rows)
    clean = decontaminate.remove_passages(docs, benchmark)
    assert clean.columns == docs.columns
    assert decontaminate.find_passages(clean, benchmark).filter("size(passages) > 0").count() == 0
    assert decontaminate.find_passages(empty, benchmark).count() == 0
    assert decontaminate.find_passages(docs, benchmark.limit(0)).filter("size(passages) > 0").count() == 0


def test_index_finds_every_occurrence():
    pick = np.random.default_rng(4)
    text = np.append(pick.integers(0, 4, 400), 0)
    index, phrases = FmIndex(text, sample=7), pick.integers(1, 5, (60, 3))
    low, high = index.search(phrases)
    for phrase, a, b in zip(phrases, low, high):
        want = [k for k in range(len(text) - 2) if (text[k : k + 3] == phrase).all()]
        assert sorted(index.locate(np.arange(a, b))) == want


def test_likelihood_prefers_unseen_texts_in_the_right_order(spark, empty):
    pick = random.Random(3)
    cycle = [f"t{k}" for k in range(12)]
    texts = [" ".join(cycle[(s + k) % 12] for k in range(200)) for s in (pick.randrange(12) for _ in range(300))]
    held_out = " ".join(cycle[k % 12] for k in range(150))
    shuffled = held_out.split()
    pick.shuffle(shuffled)
    rows = [*enumerate(texts), (1000, held_out), (1001, " ".join(shuffled)), (1002, None), (1003, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    scores = {r.doc_id: r for r in likelihood.score(table, rounds=10).collect()}
    assert scores[1000].per_token > scores[1001].per_token + 1
    assert scores[1002].log_likelihood == 0 and scores[1002].per_token is None and scores[1003].n_tokens == 0
    assert likelihood.score(empty).count() == 0


def test_word_probabilities_follow_the_model_word_by_word():
    size, pick = likelihood.CLASS_SIZE, np.random.default_rng(1)
    model = likelihood.WindowNetwork(3)
    model.load(pick.normal(0, 0.5, len(model.parameters())))
    embeddings, sides, classes, within = [v.astype(np.float64) for v in model.values]
    words = pick.integers(1, 3 * size + 1, 40)
    line = np.concatenate([[0, 0], words[:25], [0, 0], words[25:], [0, 0]])
    got = model.log_likelihood(line, at_once=7)
    for k in np.flatnonzero(line):
        hidden = np.append(np.tanh(sum(w * embeddings[line[k + s]] for s, w in zip(likelihood.SIDES, sides))), 1)
        first = np.exp(hidden @ classes[0])
        chances = np.concatenate([p * (e := np.exp(hidden @ w)) / e.sum() for p, w in zip(first / first.sum(), within)])
        assert chances.sum() == pytest.approx(1)
        assert got[k] == pytest.approx(np.log(chances[line[k] - 1]), abs=1e-3)
    assert not got[line == 0].any()


def test_scores_add_up_over_tasks_and_pieces(spark, rows):
    table = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    counts = brute_force.Counter(w for _, text, *_ in rows for w in brute_force.WORD.findall(text or ""))
    found = {r.doc_id: r for r in likelihood.score(table.repartition(4), n_known=0, rounds=0).collect()}
    for key, text, *_ in rows:
        words = brute_force.WORD.findall(text or "")
        groups = brute_force.Counter()
        for word, n in counts.items():
            groups[likelihood.group_of(word.encode())] += n
        want = sum(np.log(counts[w] / groups[likelihood.group_of(w.encode())] / likelihood.CLASS_SIZE) for w in words)
        assert found[key].n_tokens == len(words)
        assert found[key].log_likelihood == pytest.approx(want, rel=1e-4)


def test_only_whole_ranges_of_frequent_words_are_collected(spark):
    counts = spark.createDataFrame([(f"w{k}".encode(), 0, max(1, 1000 >> k // 3)) for k in range(60)], "word binary, `group` int, count long")
    top = likelihood.most_frequent(counts, 20)
    assert [r["count"] for r in top] == [max(1, 1000 >> k // 3) for k in range(18)]
    assert likelihood.most_frequent(counts.filter("count = 1"), 20) == []


@pytest.mark.parametrize("frequent", [0, 1 << 17])
def test_likelihood_tells_rare_words_of_one_group_apart(spark, monkeypatch, frequent):
    monkeypatch.setattr(likelihood, "FREQUENT", frequent)
    pick = random.Random(5)
    often, seldom, *_ = [w for w in (f"rare{k}" for k in range(100)) if likelihood.group_of(w.encode()) == 1]
    plain = [" ".join(f"w{pick.randrange(240)}" for _ in range(400)) for _ in range(60)]
    texts = [*plain, f"w1 w2 {often} w3 w4", f"w1 w2 {seldom} w3 w4", " ".join([often] * 19)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r for r in likelihood.score(table, n_known=240).collect()}
    assert len(scores) == len(texts)
    assert scores[60].log_likelihood - scores[61].log_likelihood == pytest.approx(np.log(20), abs=1e-3)
    assert scores[60].per_token == pytest.approx(scores[60].log_likelihood / 5)
