"""Clustering of vectors and the trie of conversations, against plain versions. All rows are made up for the tests."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from riskscan.llm import prefix_trie, zone_clusters


def _clusters(vectors: dict, k: int, rounds: int, scale: int) -> dict:
    ids = sorted(vectors)
    x = np.floor(scale * np.array([vectors[i] for i in ids], np.float64)).astype(np.int64)
    first = sorted(range(len(ids)), key=lambda at: hashlib.sha256(f"2:{ids[at]}".encode()).hexdigest())[:k]
    centroids = x[first].copy()
    for turn in range(rounds + 1):
        distance = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        for c in range(len(centroids)) if turn < rounds else ():
            if (cluster == c).any():
                centroids[c] = x[cluster == c].sum(axis=0) // (cluster == c).sum()
    near = distance.min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    return {i: (c, d, near[cluster == c].sum(), near.sum(), digest[c]) for i, c, d in zip(ids, cluster.tolist(), near.tolist())}


def _found(spark, rows, **settings):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string")
    return {row.vec_id: tuple(row)[1:] for row in zone_clusters.cluster_vectors(table, **settings).collect()}


def test_clusters_equal_a_plain_version(spark):
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(6, 8))
    vectors = {k: (centres[k % 6] + pick.normal(size=8) * 0.1).astype(np.float32).tolist() for k in range(900)}
    vectors |= {k: [0.25] * 8 for k in range(900, 1400)}  # copies of one vector
    odd = [(5000, None), (5001, [0.0] * 7), (5002, [float("nan")] * 8), (5003, [None] * 8), (5004, [float("inf")] * 8), (5005, []), (None, [0.0] * 8)]
    rows = [(k, v, "x") for k, v in [*vectors.items(), *odd]]
    assert _found(spark, rows, k=12, dims=8) == _clusters(vectors, 12, 5, 256)


def test_fewer_vectors_than_centroids_and_none(spark):
    vectors = {1: [0.5, -0.5], 2: [0.5, -0.5], 3: [0.1, 0.0]}
    assert _found(spark, [(k, v, None) for k, v in vectors.items()], dims=2) == _clusters(vectors, 40, 5, 256)
    assert _found(spark, [], dims=2) == {}


def test_too_large_components_are_refused(spark):
    with pytest.raises(ValueError, match="exact"):
        _found(spark, [(1, [1e30, 0.0], None)], dims=2)


def test_boxes_leave_few_candidates_of_tight_clusters_and_never_lose_the_nearest():
    pick = np.random.default_rng(8)
    centroids = pick.integers(-1000, 1000, (40, 16))
    left = []
    for centre in centroids:
        values = centre + pick.integers(-60, 60, (50, 16))
        few = zone_clusters.candidates(values.min(axis=0), values.max(axis=0), centroids)
        distance = ((values[:, None] - centroids[None]) ** 2).sum(axis=2)
        assert set(distance.argmin(axis=1)) <= set(few.tolist())
        cluster, near = zone_clusters.nearest(values, centroids)
        assert (cluster == distance.argmin(axis=1)).all() and (near == distance.min(axis=1)).all()
        left.append(len(few))
    assert np.mean(left) < 4


@pytest.mark.parametrize("dims, bits", [(2, 3), (3, 2), (5, 2)])
def test_curve_visits_every_cell_in_single_steps(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims, indexing="ij"), -1).reshape(-1, dims)
    places = [key.tobytes() for key in zone_clusters.hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=places.__getitem__)]
    assert len(set(places)) == len(cells)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def _trie(conversations: dict) -> list:
    members, children = defaultdict(list), defaultdict(int)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[conversations[conv_id][:depth]].append(conv_id)
    for path in filter(None, members):
        children[path[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, own in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += children[path] == 0
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1]) if path else 0
    found = []
    for path, own in members.items():
        ends = ",".join(str(c) for c in own if conversations[c] == path)
        parent = members[path[:-1]][0] if path else None
        counts = (len(own), children[path], leaves[path], saved[path])
        found.append((own[0], len(path), parent, *counts, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=repr)


def test_trie_equals_a_plain_version(spark):
    pick = np.random.default_rng(1)
    talk = lambda n: tuple((str(pick.choice(["user", "bot"])), "hé" * int(pick.integers(0, 3))) for _ in range(n))
    conversations = {int(c): talk(int(pick.integers(1, 9))) for c in range(-40, 300)}
    long = talk(30)
    conversations |= {1000 + k: long[: 10 + k] for k in range(21)}  # over several rows of turns
    conversations |= {k: long for k in range(5000, 14_500, 7)}  # copies, ids in several ranges
    rows = [(c, k, role, text, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "no id", "x"))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string")
    found = prefix_trie.prefix_trie(prefix_trie.number_turns(table.repartition(6)), width=4)
    assert sorted((tuple(row) for row in found.collect()), key=repr) == _trie(conversations)


def test_turns_without_number_role_or_text(spark):
    kind = "conv_id long, turn long, role string, text string"
    rows = [(1, 0, "user", "b"), (1, None, None, "a"), (2, 3, "user", None), (2, 3, "user", None)]
    found = prefix_trie.prefix_trie(prefix_trie.number_turns(spark.createDataFrame(rows, kind))).collect()
    expected = _trie({1: (("", "a"), ("user", "b")), 2: (("user", ""), ("user", ""))})
    assert sorted((tuple(row) for row in found), key=repr) == expected
    assert prefix_trie.prefix_trie(prefix_trie.number_turns(spark.createDataFrame([], kind))).collect() == []


def test_conversation_without_turns_ends_at_the_root(spark):
    rows = [(1, 0, None, 0), (2, 0, None, 0), (2, 1, b"x" * 16, 5)]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, position int, id binary, chars long"))
    assert {(r.depth, r.conv_id, r.n_convs, r.n_children, r.n_leaves) for r in found.collect()} == {(0, 1, 2, 1, 1), (1, 2, 1, 0, 1)}
