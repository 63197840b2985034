"""Fingerprint groups, the source audit and vector codes against plain Python versions, on small made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import divergence, simhash, vector_codes
from tests.llm import brute_force


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: near copies of one page, repeats, words outside ASCII, very long, empty and missing ones."""
    pick = random.Random(11)
    words = [f"{a}{b}" for a in "aeiouß" for b in ["lm", "rn", "st", "KD", "é"]]
    page = [pick.choice(words) for _ in range(300)]
    texts = []
    for _ in range(70):
        copy = list(page)
        for _ in range(pick.randint(0, 6)):
            copy[pick.randrange(300)] = pick.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(pick.choices(words, range(1, 31), k=pick.randint(1, 80))) for _ in range(90)]
    texts += [None, "", " \n", "one", "ONE two", "one", "123 !?", "again and again " * 4000]
    return [
        (k * 7 % 1009, text, pick.choice(["en", "en", "de", None, ""]), None if k % 11 == 0 else f"s{k % 4}", "x", 1)
        for k, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Texts with columns whose names also occur inside or in the results of the operators."""
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, Fingerprint string, Rank int").repartition(3).cache()


@pytest.mark.parametrize("most", [1, 1024])
def test_fingerprint_groups(docs, rows, monkeypatch, most):
    monkeypatch.setattr(simhash, "MOST", most)
    got = sorted(tuple(r) for r in simhash.group_near_copies(docs).collect())
    want = brute_force.fingerprints([r[:2] for r in rows], 3, 3)
    assert got == want
    assert len({r[2] for r in want}) < len({r[1] for r in want}) < len(want)


def test_fingerprints_of_random_bits_link_up_to_three_differences(spark):
    pick = random.Random(2)
    values = [pick.getrandbits(64) - (1 << 63) for _ in range(40)]
    near = [v ^ sum(1 << b for b in pick.sample(range(63), k % 6)) for k, v in enumerate(values * 6)]
    links = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in set(values + near)], "print long")).collect()
    got = brute_groups({(r["a"], r["b"]) for r in links})
    pairs = {(a, b) for a in set(values + near) for b in set(values + near) if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert got == brute_groups(pairs)
    with pytest.raises(ValueError):
        simhash.near_fingerprints(spark.createDataFrame([(1,)], "print long"), most_differing=4)


def brute_groups(pairs):
    """The sets that pairs connect."""
    groups = []
    for pair in pairs:
        joined = set(pair).union(*(g for g in groups if g & set(pair)))
        groups = [g for g in groups if not g & joined] + [joined]
    return {frozenset(g) for g in groups}


def test_fingerprint_groups_without_rows_or_ids(spark, docs):
    assert simhash.group_near_copies(docs.limit(0)).count() == 0
    found = simhash.group_near_copies(spark.createDataFrame([(None, "a b"), (None, "c"), (5, "a b"), (5, "a b")], "doc_id long, text string"))
    assert sorted(((r[0], r[2]) for r in found.collect()), key=str) == [(5, 5), (5, 5), (None, 5), (None, None)]


@pytest.mark.parametrize(("least", "block"), [(10, 1 << 16), (3, 20), (10**6, 1 << 16)])
def test_source_audit(docs, rows, monkeypatch, least, block):
    monkeypatch.setattr(divergence, "BLOCK_ROWS", block)
    got = sorted(tuple(r) for r in divergence.audit_sources(docs, least, top=4).collect())
    assert got == brute_force.source_audit([r[1:4] for r in rows], least, 4)
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def test_shares_are_exact_for_huge_counts(spark):
    count, n, v = 3 * 10**12 + 7, 10**15 + 3, 10**9 + 1
    got = spark.range(1).select(divergence.share(F.lit(count), F.lit(n), F.lit(v))).first()[0]
    assert got == 1 + 10**9 * (count + 2) // (n + 2 * v)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors in clusters, with ties, repeats and rows that cannot be coded."""
    pick = np.random.default_rng(5)
    centres = pick.normal(0, 0.3, (6, 16))
    found = [(centres[k % 6] + pick.normal(0, 0.05, 16)).round(4).tolist() for k in range(700)]
    found += [found[3], found[3], [0.0] * 16, [-0.25] * 16, None, [], [float("nan")] * 16, [1.0] * 15 + [None], [1.0] * 15 + [float("inf")]]
    return [(k * 31 % 1009, v, None if k % 7 == 0 else k % 3, "x") for k, v in enumerate(found)]


@pytest.mark.parametrize("n_parts", [2, 8])
def test_vector_codes(spark, vectors, n_parts):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int, Code string").repartition(3)
    found = vector_codes.compress(table, n_parts)
    want, books = brute_force.vector_codes([r[:2] for r in vectors], n_parts, 16, 6)
    assert found.codebooks.tolist() == books
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in found.codes.collect()) == want
    labels = {r[0]: r[2] for r in vectors}
    assert all(labels[r.vec_id] == r.label for r in found.codes.collect())
    key, code, error = want[5]
    original = next(v for k, v, *_ in vectors if k == key)
    assert ((vector_codes.decoded(code, found.codebooks) - original) ** 2).sum() == pytest.approx(error / 4096**2, abs=0.01)


def test_vector_codes_of_few_or_odd_vectors(spark):
    kind = "vec_id long, embedding array<float>, label string"
    assert vector_codes.compress(spark.createDataFrame([], kind)).codes.count() == 0
    few = [(None, [1.0] * 8, None), (4, [2.0] * 8, "a"), (4, [2.0] * 8, "a"), (5, [9e9] * 8, "a"), (6, [1.0] * 9, "a")]
    found = vector_codes.compress(spark.createDataFrame(few, kind))
    assert found.codebooks.shape == (8, 3, 1)
    assert sorted((str(r.vec_id), r.error) for r in found.codes.collect()) == [("4", 0), ("4", 0), ("None", 0)]
    with pytest.raises(ValueError):
        vector_codes.compress(spark.createDataFrame([(1, [1.0] * 9, "a")], kind))


def test_box_shortlists_keep_every_nearest_entry():
    pick = np.random.default_rng(8)
    points, entries = pick.integers(-300, 300, (5000, 2)), pick.integers(-300, 300, (16, 2))
    blocks = vector_codes.Blocks.of(points)
    assert sorted(blocks.order) == list(range(5000))
    distance = ((blocks.points[:, :, None] - entries) ** 2).sum(axis=3)
    candidates = vector_codes.shortlists(blocks, entries)
    assert candidates[np.arange(len(candidates))[:, None], distance.argmin(axis=2)].all()
    assert candidates.mean() < 0.4


def test_hilbert_order_moves_one_cell_at_a_time():
    side = 1 << vector_codes.GRID_BITS
    grid = np.stack(np.meshgrid(np.arange(side), np.arange(side)), axis=-1).reshape(-1, 2)
    line = grid[vector_codes.hilbert_order(grid)]
    assert (np.abs(np.diff(line, axis=0)).sum(axis=1) == 1).all()
