"""Graph, set-mining and similarity jobs against brute force over independently decoded inputs."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from ladderlake.plans import graphs, marts, star
from tests.compare import duckdb_rows

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def holdings(tables):
    """Distinct (league, date, character_id, item_name) decoded by DuckDB."""
    _, rows = duckdb_rows(f"{tables}/{FOLDER}", "WITH " + star.HOLDINGS_SQL +
                          " SELECT DISTINCT league, date, character_id, item_name FROM inventory_uses")
    return rows


def _pairs(tables):
    _, rows = duckdb_rows(f"{tables}/{FOLDER}", marts.ITEM_COOCCURRENCE_PAIRS_SQL)
    return rows


def test_components_match_union_find(spark, tables, holdings):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for league, _, _, item in holdings:
        parent.setdefault((league, item), (league, item))
    for league, a, b, _, _ in _pairs(tables):
        ra, rb = find((league, a)), find((league, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node[1])
    expected = {}
    for root, names in members.items():
        for n in names:
            expected[(root[0], n)] = (min(names), len(names))
    got = {(r.league, r.item_name): (r.component, r.component_size)
           for r in graphs.item_cousage_components(spark, f"{tables}/{FOLDER}").collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark, tables, holdings):
    nodes = sorted({(lg, item) for lg, _, _, item in holdings})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for league, a, b, together, _ in _pairs(tables):
        w[index[(league, a)], index[(league, b)]] = together
        w[index[(league, b)], index[(league, a)]] = together
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = (rank[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        new = 0.15 / n + 0.85 * (flow + rank[out == 0].sum() / n)
        if np.abs(new - rank).max() < 1e-15:
            rank = new
            break
        rank = new
    got = {(r.league, r.item_name): (r.rank, r.position) for r in graphs.item_cousage_rank(spark, f"{tables}/{FOLDER}").collect()}
    assert len(got) == n
    for node, i in index.items():
        assert got[node][0] == pytest.approx(rank[i], rel=1e-7, abs=1e-12)
    assert abs(sum(v[0] for v in got.values()) - 1.0) < 1e-9
    order = sorted(nodes, key=lambda x: (-rank[index[x]], x[1]))
    assert [got[x][1] for x in order[:20]] == list(range(1, 21))


def test_frequent_item_sets_match_brute_force(spark, tables, holdings):
    baskets = defaultdict(set)
    for league, date, character, item in holdings:
        baskets[(league, date, character)].add(item)
    per_league = defaultdict(list)
    for (league, _, _), items in baskets.items():
        per_league[league].append(sorted(items))
    expected = {}
    for league, sets in per_league.items():
        counts = Counter()
        for items in sets:
            for size in (2, 3):
                counts.update(itertools.combinations(items, size))
        for combo, c in counts.items():
            if c >= 0.01 * len(sets):
                expected[(league, combo)] = c
    got = {(r.league, tuple(r["items"])): r.baskets for r in graphs.frequent_item_sets(spark, f"{tables}/{FOLDER}").collect()}
    assert got == expected


@pytest.mark.parametrize("block", [256, 7])
def test_similarity_matches_brute_force(spark, tables, monkeypatch, block):
    monkeypatch.setattr(graphs, "BLOCK", block)
    _, rows = duckdb_rows(f"{tables}/{FOLDER}", graphs.LATEST_BUILD_FEATURES_SQL)
    builds = defaultdict(set)
    for league, _, character, feature in rows:
        builds[(league, character)].add(feature)
    expected = {}
    for (league, c), feats in builds.items():
        scored = []
        for (other_league, o), other in builds.items():
            if other_league != league or o == c:
                continue
            sim = len(feats & other) / len(feats | other)
            if sim > 0:
                scored.append((-sim, o))
        for rank, (neg, o) in enumerate(sorted(scored)[:5], start=1):
            expected[(league, c, rank)] = (o, -neg)
    got = {(r.league, r.character_id, r.rank): (r.neighbour_id, r.similarity)
           for r in graphs.build_similarity_search(spark, f"{tables}/{FOLDER}").collect()}
    assert got.keys() == expected.keys()
    for key, (o, sim) in expected.items():
        assert got[key][0] == o and got[key][1] == pytest.approx(sim)
