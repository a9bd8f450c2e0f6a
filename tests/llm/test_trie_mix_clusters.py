"""Conversation tries, source mixes and centroid clusters against plain loops, on made-up rows."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from procurelens.llm import centroid_clusters, conversation_trie, source_mix

TURNS = "conv_id long, turn int, role string, text string, depth string, shard int"


def plain_trie(conversations):
    """Node columns from every conversation's list of (role, text)."""
    members, children = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    rows = {}
    for path in sorted(members, key=len, reverse=True):
        below = [rows[child] for child in children.get(path, [])]
        ends = ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
        rows[path] = (
            min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
            len(below), sum(row[5] for row in below) or 1,
            sum(row[6] for row in below) + (len(members[path]) - 1) * len(path[-1][1] if path else ""),
            hashlib.sha256(ends.encode()).hexdigest())
    return sorted(rows.values(), key=repr)


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_trie_equals_plain_prefixes(spark, shards):
    rng = random.Random(shards)
    conversations = {c: [(rng.choice("ua"), rng.choice(["", "x", "yé", "long text"]))
                         for _ in range(rng.randint(1, 5))] for c in range(-3, 150)}
    conversations |= {c: [("u", "same"), ("a", "same")] for c in range(1000, 1400)}  # a third of all rows and more
    conversations[5000] = [("u", "deep")] * 700
    conversations[5001] = conversations[5000][:650] + [("u", "other")]
    rows = [(c, n, role or None, text or None, "own", 1)
            for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rows.append((None, 0, "u", "no id", None, None))
    rng.shuffle(rows)
    gathered = conversation_trie.gather_turns(spark.createDataFrame(rows, TURNS))
    turnless = spark.createDataFrame([(7000,)], "conv_id long").join(gathered, "conv_id", "left").select(
        "conv_id", F.coalesce("turns", F.expr("slice(array(named_struct('role', '', 'text', '')), 1, 0)")).alias("turns"))
    conversations[7000] = []
    found = conversation_trie.prefix_trie(gathered.union(turnless), shards).collect()
    assert sorted(map(tuple, found), key=repr) == plain_trie(conversations)


def test_trie_orders_turns_and_takes_an_empty_table(spark):
    rows = [(1, 2, "u", "b", None, None), (1, None, "u", "a", None, None), (1, 2, "a", "c", None, None)]
    turns = conversation_trie.gather_turns(spark.createDataFrame(rows, TURNS)).first().turns
    assert [tuple(turn) for turn in turns] == [("u", "a"), ("a", "c"), ("u", "b")]
    empty = conversation_trie.gather_turns(spark.createDataFrame([], TURNS))
    assert conversation_trie.prefix_trie(empty).collect() == []


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    names = sorted((n for n in sizes if n is not None), key=lambda n: n.encode()) + [n for n in sizes if n is None]
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, capped = share * sum(sizes.values()), set()
    while True:
        unit = left / (sum(weight[n] for n in names if n not in capped) or 1)
        above = {n for n in names if n not in capped and unit * weight[n] > most * sizes[n]}
        if not above:
            return {n: most * sizes[n] if n in capped else unit * weight[n] for n in names}
        left -= sum(most * sizes[n] for n in above)
        capped |= above


def test_mix_meets_every_target(spark):
    rng = random.Random(4)
    sources = ["b", "a", None, "Z", "é", "", "hot", "none"]
    rows = [(n if n % 50 else None, rng.choice(sources[:-1]), rng.choice([0, 1, 7, 300, None]), "mine", n)
            for n in range(900)]
    rows += [(n, "hot", 20, "mine", n) for n in range(2000, 2700)] + [(5, "hot", 20, "mine", 5)] * 300
    rows += [(3000, "none", 0, "mine", 0), (3001, "b", 40_000, "mine", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, size int, taken string, position long")
    mixed = source_mix.mix_sources(frame).collect()
    assert len(mixed) == len(rows)
    sizes, taken = dict.fromkeys(sources, 0), dict.fromkeys(sources, 0)
    for row in mixed:
        sizes[row.source] += row.size or 0
        taken[row.source] += row.taken
        assert 0 <= row.taken <= 2 * (row.size or 0)
    targets = plain_targets(sizes)
    for row in mixed:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(targets[row.source])
    for source in sources:
        assert abs(taken[source] - targets[source]) <= 0.5
    again = source_mix.mix_sources(frame.repartition(5, "position")).select("doc_id", "source", "size", "taken")
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(
        ((row.doc_id, row.source, row.size, row.taken) for row in mixed), key=repr)
    assert source_mix.mix_sources(frame.limit(0)).collect() == []


def test_mix_writes_passes_and_cuts_the_last_one(spark):
    rows = [(1, " one two\nthree", 3, 8), (2, "left out", 2, 0), (3, "all of it ", 3, 3)]
    passes = source_mix.mixed_texts(spark.createDataFrame(rows, "doc_id long, text string, size long, taken long"))
    assert sorted((row.doc_id, row["pass"], row.text) for row in passes.collect()) == [
        (1, 1, " one two\nthree"), (1, 2, " one two\nthree"), (1, 3, " one two"), (3, 1, "all of it ")]


def plain_clusters(rows, clusters, rounds):
    vectors = {key: [math.floor(1024 * x) for x in vector] for key, vector in rows}
    order = sorted(vectors, key=lambda key: hashlib.sha256(f"3:{key}".encode()).hexdigest())
    centroids = [vectors[key] for key in order[:clusters]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for vector in vectors.values():
            members[nearest(vector)[1]].append(vector)
        centroids = [[sum(column) // len(own) for column in zip(*own)] if own else centroid
                     for own, centroid in zip(members, centroids)]
    return {key: nearest(vector) for key, vector in vectors.items()}, centroids


@pytest.mark.parametrize("dimensions,spread", [(2, 1.0), (3, 1e5), (6, 0.01)])
def test_clusters_equal_a_plain_search(spark, dimensions, spread):
    rng = random.Random(dimensions)
    rows = [(n, [rng.gauss(n % 5, 1) * spread for _ in range(dimensions)]) for n in range(300)]
    rows += [(n, rows[0][1]) for n in range(300, 450)]  # equal vectors, first centroids among them
    odd = [(900, None), (901, []), (902, [1.0]), (903, [None] * dimensions), (904, [math.nan] * dimensions),
           (905, [math.inf] * dimensions)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn(
        "cluster", F.lit("own"))
    found = centroid_clusters.cluster_vectors(frame, clusters=12, rounds=4, dimensions=dimensions).collect()
    expected, centroids = plain_clusters(rows, 12, 4)
    assert {row.vec_id: (row.distance, row.cluster) for row in found} == expected and len(found) == len(rows)
    for row in found:
        assert row.inertia == sum(distance for distance, _ in expected.values())
        assert row.cluster_inertia == sum(d for d, cluster in expected.values() if cluster == row.cluster)
        text = ",".join(map(str, centroids[row.cluster]))
        assert row.centroid_sha256 == hashlib.sha256(text.encode()).hexdigest()
    unusable = frame.where("vec_id >= 900")
    assert centroid_clusters.cluster_vectors(unusable, dimensions=dimensions).collect() == []
