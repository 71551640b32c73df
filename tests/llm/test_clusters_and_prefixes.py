"""Clusters, fingerprints and conversation prefixes against brute-force versions, on rows made up for these tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from paytide.llm.clustering import cluster_vectors
from paytide.llm.fingerprints import similar_fingerprints
from paytide.llm.prefixes import prefix_trie


def plain_clusters(vectors, k, rounds):
    """Lloyd's algorithm over all distances, in whole numbers."""
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    points = np.array([np.floor(256 * np.array(vectors[i])) for i in ids]).astype(int)
    centroids = points[:k].copy()
    for last in range(rounds + 1):
        away = ((points[:, None] - centroids) ** 2).sum(2)
        nearest = away.argmin(1)
        if last < rounds:
            for c in set(nearest.tolist()):
                centroids[c] = points[nearest == c].sum(0) // (nearest == c).sum()
    return {i: (int(c), int(d), centroids[c].tolist()) for i, c, d in zip(ids, nearest, away.min(1))}


@pytest.mark.parametrize("clusters", [1, 2, 7, 500])
def test_clusters_equal_plain_k_means(spark, clusters):
    rng = random.Random(clusters)
    # few distinct values, so that many distances are ties, and some vectors are equal
    vectors = {i: [rng.choice([-0.5, 0.0, 0.25, 0.3]) + i % 5 for _ in range(4)] for i in range(300)}
    vectors |= {400: vectors[3], 401: vectors[3]}
    odd = [(500, None), (501, [1.0]), (502, [1.0, None, 1.0, 1.0]), (503, [float("nan")] * 4), (504, [float("-inf")] * 4), (505, [1e300] * 4)]
    table = spark.createDataFrame([(i, v, 1) for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<double>, cluster int")
    want = plain_clusters(vectors, clusters, 3)
    found = cluster_vectors(table, size=4, clusters=clusters, rounds=3).collect()
    assert {x.vec_id: (x.cluster, x.distance, x.centroid) for x in found} == want and len(found) == len(want)
    totals = Counter()
    for c, d, _ in want.values():
        totals[c] += d
    assert all((x.cluster_inertia, x.inertia) == (totals[x.cluster], sum(totals.values())) for x in found)
    assert cluster_vectors(table.limit(0), size=4).count() == 0


def plain_fingerprint(text, n):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "One  two", "one two", "É é x\ty", "word " * 70_000]
    for _ in range(15):
        base = [f"w{rng.randrange(5000)}" for _ in range(400)]
        for changes in (0, 0, 1, 2, 4, 9):
            copy = base.copy()
            for _ in range(changes):
                copy[rng.randrange(400)] = "changed"
            texts.append(" ".join(copy))
    rows = [(i, x, "a") for i, x in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (5, "one two", "again"), (None, "no id", "a")], "doc_id long, text string, id string")
    prints = {i: plain_fingerprint(x, 3) for i, x, _ in rows}
    low = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            low[i] = min(low[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    found = similar_fingerprints(docs, shingle=3).collect()
    assert len(found) == docs.count()
    assert {x.doc_id: (x.fingerprint, x.component_id) for x in found if x.doc_id is not None} == {i: (f"{p:016x}", low[i]) for i, p in prints.items()}
    assert 1 < sum(a != b for a, b in low.items()) and len({prints[i] for i in prints}) > len(set(low.values()))
    assert similar_fingerprints(docs.limit(0)).count() == 0


@pytest.mark.parametrize("shard_turns", [1, 20, 200_000])
def test_prefix_nodes_equal_a_dictionary_of_all_beginnings(spark, shard_turns):
    rng = random.Random(1)
    # made-up chat turns; few different ones, so that many conversations begin alike
    talks = {c: [(rng.choice("ua"), rng.choice(["", "hi", "né", "long " * 9])) for _ in range(rng.choice([0, 1, 3, 5]))] for c in range(-3, 150)}
    talks |= {c: [("u", "same"), ("a", "same")] for c in range(1000, 1700)}
    talks |= {5000: [("u", str(i)) for i in range(60)], 5001: [("u", str(i)) for i in range(59)]}
    rows = [(c, i if i else None, r, t or None, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "u", "no id", "x")], "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")

    members, ends, below = defaultdict(list), defaultdict(list), Counter()
    for c in sorted(talks):
        path = tuple(talks[c])
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
        ends[path].append(c)
    below.update(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, convs in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not below[p]
            saved[p[:d]] += (len(convs) - 1) * len(p[-1][1]) if p else 0
    digest = lambda p: hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()
    want = [(c[0], len(p), members[p[:-1]][0] if p else None, len(c), below[p], leaves[p], saved[p], digest(p)) for p, c in members.items()]
    found = prefix_trie(turns, ids, shard_turns=shard_turns).collect()
    assert Counter(map(tuple, found)) == Counter(want)
    assert prefix_trie(turns.limit(0)).count() == 0
