"""Spelling variants, shards and vector clusters against brute force, over rows made up for the tests."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from velostar.llm import centroids, queries, sharding, spelling

#: Made-up words: chains of forms, ties, repeated letters, accents, and one too short or too rare.
WORDS = {
    "balloon": 400, "baloon": 60, "baloonx": 12, "balloons": 60, "ballooon": 5, "alloon": 5, "calloon": 5, "straße": 30, "strase": 6, "ÉCOLES": 9,
    "École": 40, "aaaaaa": 7, "aaaaaaa": 7, "aaaaaaaa": 50, "banana": 25, "bananas": 125, "bananas" + "x" * 3000: 6, "bananas" + "x" * 2999: 30, "ananas": 4, "kitten": 5, "sitten": 25, "kitted": 25,
}


def near(u, v):
    """Whether one inserted, deleted or replaced letter turns ``u`` into ``v``."""
    if u == v or abs(len(u) - len(v)) > 1:
        return False
    u, v = sorted((u, v), key=len)
    i = next((i for i, (a, b) in enumerate(zip(u, v)) if a != b), len(u))
    return u[i + (len(u) == len(v)):] == v[i + 1:]


@pytest.mark.parametrize("block", [spelling.BLOCK, 2])
def test_spelling_variants(spark, monkeypatch, block):
    monkeypatch.setattr(spelling.near_pairs, "__defaults__", (block,))
    texts = [(i, f"{w}1{w.swapcase() if w.isascii() else w}, " * (n // 2) + w * (n % 2)) for i, (w, n) in enumerate(WORDS.items())] + [(None, None), (None, ""), (1, "?")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    lower = lambda w: "".join(c.lower() if c.isascii() else c for c in w)
    counts = {lower(w): n for w, n in WORDS.items() if len(w) >= 6 and n >= 5}
    expected = {}
    for word, n in counts.items():
        others = sorted((-counts[v], v) for v in counts if near(word, v))
        form = others[0][1] if others and -others[0][0] >= 5 * n else None
        expected[word] = (form, n, len(others), counts[form] if form else None)
    root = lambda w: root(expected[w][0]) if expected[w][0] else w
    result = spelling.spelling_variants(spelling.words_of(docs)).collect()
    assert {r["word"]: (r["form"], r["n"], r["n_near"], r["form_n"]) for r in result} == expected
    assert {r["word"]: r["root"] for r in result} == {w: root(w) for w in counts} and len(result) == len(counts)
    assert root("baloonx") == "balloon" and expected["kitten"][0] == "kitted"
    assert spelling.spelling_variants(spelling.words_of(docs.where("false"))).count() == 0


def test_the_acceptor_is_minimal_and_keeps_the_order():
    state = spelling.minimal_acceptor(["tap", "taps", "top", "tops"])
    assert state.words == 4 and state.edges["t"][0].edges["a"][0] is state.edges["t"][0].edges["o"][0]
    assert sorted(spelling.near_words(state)) == [(0, 1), (0, 2), (1, 3), (2, 3)]
    assert list(spelling.near_words(spelling.minimal_acceptor([]))) == []


def shares(spark, shards, n=40_000):
    return np.array([r[0] for r in spark.range(n).select(sharding.shard_of(F.col("id"), shards)).collect()])


def test_documents_follow_the_weights_and_move_only_where_they_change(spark):
    shards = [sharding.Shard(i, f"region{i // 4}", f"rack{i // 2}", 1 + i % 2) for i in range(8)]
    before = shares(spark, shards)
    for shard in shards:
        expected = len(before) * shard.weight / 12
        assert abs((before == shard.number).sum() - expected) < 5 * math.sqrt(expected)
    grown = shares(spark, [*shards, sharding.Shard(8, "new", "new", 2)])
    assert set(grown[grown != before]) == {8}
    heavier = shares(spark, [shards[0]._replace(weight=3), *shards[1:]])  # its rack and region gain weight as well
    moved = heavier != before
    assert moved.any() and set(heavier[moved]) <= {0, 1, 2, 3} and not ((before[moved] < 4) & (heavier[moved] > 1)).any()
    assert set(shares(spark, [shards[0]._replace(weight=0), *shards[1:]], 2000)) == set(range(1, 8))
    with pytest.raises(ValueError):
        sharding.shard_of(F.lit(1), [shards[0]._replace(weight=0)])


def test_slots_have_no_gaps(spark):
    rows = [(i % 50 if i % 3 else None, "copy" if i % 2 else None, i % 2, "own") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Place long, Slot string").repartition(7)
    placed = sharding.with_slots(docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), queries.SHARDS)))
    assert placed.columns == ["doc_id", "text", "Place", "shard", "slot"]
    found = placed.collect()
    assert Counter(r[:3] for r in found) == Counter(r[:3] for r in rows)
    for shard, n in Counter(r["shard"] for r in found).items():
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(n))
    assert len({r["shard"] for r in found if r["doc_id"] is None}) == 1
    assert sharding.with_slots(docs.where("false").withColumn("shard", F.lit(1))).count() == 0


def clusters_by_hand(vectors, k=16, rounds=3):
    """Clusters of {key: floats} in plain integers."""
    kept = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    around = [kept[i] for i in order[:k]]
    square = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    assign = lambda: {i: min((square(v, c), number) for number, c in enumerate(around)) for i, v in kept.items()}
    for _ in range(rounds):
        assigned = assign()
        for number in range(len(around)):
            members = [kept[i] for i in kept if assigned[i][1] == number]
            if members:
                around[number] = [sum(column) // len(members) for column in zip(*members)]
    return assign(), around


@pytest.mark.parametrize("spread", [1.0, 0.0, 1e5])
def test_vectors_join_the_nearest_centroid(spark, spread):
    random = np.random.default_rng(3)
    vectors = {i: (random.normal(size=64) * spread).tolist() for i in range(150)} | {i: [0.25] * 64 for i in range(200, 260)}
    odd = [(300, None), (301, [0.5] * 63), (302, [0.5] * 65), (303, [None] + [0.5] * 63), (304, [math.nan] * 64), (305, [math.inf] * 64), (306, [])]
    table = spark.createDataFrame([(*row, "own") for row in [*vectors.items(), *odd]], "vec_id long, embedding array<double>, cluster string").repartition(5)
    assigned, around = centroids.cluster_vectors(table)
    expected, by_hand = clusters_by_hand(vectors)
    assert {r["vec_id"]: (r["distance"], r["cluster"]) for r in assigned.collect()} == expected
    found = around.orderBy("cluster").collect()
    assert [r["centroid"] for r in found] == by_hand
    assert [(r["n"], r["inertia"]) for r in found] == [(sum(c == i for _, c in expected.values()), sum(d for d, c in expected.values() if c == i)) for i in range(16)]


def test_few_vectors_and_null_keys(spark):
    table = spark.createDataFrame([(None, [1.0] * 64), (None, [1.0] * 64), (7, [-2.0] * 64)], "vec_id long, embedding array<float>")
    assigned, around = centroids.cluster_vectors(table)
    assert sorted((r["vec_id"] or 0, r["cluster"], r["distance"]) for r in assigned.collect()) == [(0, 1, 0), (0, 1, 0), (7, 0, 0)] and around.count() == 3
    assert [t.count() for t in centroids.cluster_vectors(table.where("false"))] == [0, 0]
    with pytest.raises(Exception, match="64 bits"):
        centroids.cluster_vectors(table.withColumn("embedding", F.array_repeat(F.lit(1e300), 64)))
