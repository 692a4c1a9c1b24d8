"""Set-similarity joins, MinHash estimates, connected components and greedy cover against brute force."""

from __future__ import annotations

import itertools
import random

import pytest

from wildrange.operators.components import component_roots, connected_components
from wildrange.operators.greedy import greedy_cover
from wildrange.operators.minhash import minhash_similar_pairs
from wildrange.operators.setjoin import jaccard_join, overlap_join


def _random_sets(seed=3, n_sets=40, universe=30):
    rng = random.Random(seed)
    sets = {}
    for s in range(n_sets):
        size = rng.choice([0, 1, 2, 3, 5, 8, 12])
        sets[f"s{s:02d}"] = set(rng.sample(range(universe), size))
    # A hot set that overlaps with many others, and two identical sets.
    sets["hot"] = set(range(universe))
    sets["twin_a"] = {1, 2, 3}
    sets["twin_b"] = {1, 2, 3}
    return sets


def _members(spark, sets):
    rows = [(k, e) for k, v in sets.items() for e in v]
    return spark.createDataFrame(rows, "set_id string, elem long")


@pytest.mark.parametrize("threshold", [0.2, 0.5, 1.0])
def test_jaccard_join_matches_brute_force(spark, threshold):
    sets = _random_sets()
    got = {(r["a"], r["b"]): r["jaccard"] for r in jaccard_join(_members(spark, sets), threshold).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= threshold:
                want[(a, b)] = j
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


@pytest.mark.parametrize("min_shared", [1, 3])
def test_overlap_join_matches_brute_force(spark, min_shared):
    sets = _random_sets(seed=11)
    got = {(r["a"], r["b"]): r["shared"] for r in overlap_join(_members(spark, sets), min_shared).collect()}
    want = {
        (a, b): len(sets[a] & sets[b])
        for a, b in itertools.combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= min_shared
    }
    assert got == want


def test_minhash_finds_identical_and_close_sets(spark):
    sets = {"a": set(range(100)), "b": set(range(100)), "c": set(range(5, 100)), "d": set(range(500, 600))}
    got = {(r["a"], r["b"]): r["jaccard"] for r in minhash_similar_pairs(_members(spark, sets), 0.8).collect()}
    assert got[("a", "b")] == pytest.approx(1.0)
    assert got[("a", "c")] == pytest.approx(0.95, abs=0.08)
    assert not any("d" in k for k in got)


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    groups = {g: set(rng.sample(range(40), 15)) for g in ("x", "y", "z")}
    groups["lonely"] = {7}
    edge_list = [(a, a + 1) for a in range(0, 39, 2)] + [(rng.randrange(40), rng.randrange(40)) for _ in range(15)]
    edges = edge_list + [(b, a) for a, b in edge_list]
    nodes_df = spark.createDataFrame([(g, n) for g, ns in groups.items() for n in ns], "grp string, node long")
    edges_df = spark.createDataFrame(edges, "a long, b long")
    got = {(r["grp"], r["node"]): r["component"] for r in connected_components(nodes_df, edges_df).collect()}
    for g, ns in groups.items():
        want = _union_find(ns, edges)
        for n in ns:
            assert got[(g, n)] == want[n]


def test_greedy_cover_order_and_ties(spark):
    pairs = [("g1", 1), ("g1", 2), ("g1", 3), ("g2", 3), ("g2", 4), ("g3", 4), ("g3", 5), ("g4", 1), ("g4", 1)]
    df = spark.createDataFrame(pairs, "garden string, item long")
    rows = greedy_cover(df, "garden", ["item"]).orderBy("step").collect()
    assert [(r["garden"], r["new_pairs"], r["cumulative_pairs"]) for r in rows] == [("g1", 3, 3), ("g3", 2, 5)]
    assert rows[-1]["cumulative_share"] == pytest.approx(1.0)


def test_long_chain_is_one_component(spark):
    edges = spark.range(1500).selectExpr("id as a", "id + 1 as b")
    roots = component_roots(edges)
    assert roots.count() == 1501 and roots.select("root").distinct().count() == 1


def test_minhash_bands_follow_the_threshold(spark):
    # Sets that share 30 of 70 to 130 elements: similarities from 0.23 to 0.43.
    sets = {i: set(range(30)) | {1000 * i + j for j in range(20 + i)} for i in range(1, 30)}
    got = {tuple(sorted((int(r["a"]), int(r["b"])))) for r in minhash_similar_pairs(_members(spark, sets), 0.2).collect()}
    near = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.3}
    assert len(near - got) <= 0.02 * len(near)
