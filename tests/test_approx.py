"""Approximate aggregates stay within their stated error bounds of the exact answers."""

from __future__ import annotations

from collections import defaultdict

from ladderlake.plans import approx, landing, marts, star
from tests.compare import duckdb_rows

FOLDER = "sf0.01"


def test_item_users_within_bound(spark, tables):
    root = f"{tables}/{FOLDER}"
    _, held = duckdb_rows(root, "WITH " + star.HOLDINGS_SQL + """
        SELECT league, (year(date) * 10000 + month(date) * 100 + day(date))::INT, item_name, count(DISTINCT character_id)
        FROM inventory_uses GROUP BY ALL""")
    exact = {(a, b, c): n for a, b, c, n in held}
    got = {(r.league, r.date_id, r.item_name): r.users_estimate for r in approx.approx_item_users(spark, root).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(2, 0.05 * n)


def test_item_users_are_counted_in_sketches_that_grow(spark, tables, capsys):
    approx.approx_item_users(spark, f"{tables}/{FOLDER}").explain()
    plan = capsys.readouterr().out
    assert "hll_sketch_agg" in plan
    assert "approx_count_distinct" not in plan


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    target = q * (n - 1)
    ranks = [i for i, v in enumerate(values) if v == estimate]
    return bool(ranks) and any(abs(i - target) <= 0.01 * n + 1 for i in ranks)


def test_price_quantiles_within_rank_bound(spark, tables):
    root = f"{tables}/{FOLDER}"
    groups = defaultdict(list)
    for r in landing.land_price_feeds(spark, root).where("chaosvalue is not null").select(
            "league", "feed", "date", "chaosvalue").collect():
        groups[(r.league, r.feed, r.date)].append(r.chaosvalue)
    got = approx.approx_price_quantiles(spark, root).collect()
    assert {(r.league, r.feed, r.date) for r in got} == groups.keys()
    for r in got:
        values = groups[(r.league, r.feed, r.date)]
        assert r.n == len(values)
        for q, est in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            assert _rank_ok(values, est, q)


def test_attribute_quartiles_within_rank_bound(spark, tables):
    root = f"{tables}/{FOLDER}"
    groups = defaultdict(list)
    for r in marts.attribute_values(star.fct_characters(spark, root)).collect():
        groups[(r.league, r["class"], r.attribute)].append(r.value)
    got = approx.approx_attribute_quartiles(spark, root).collect()
    assert {(r.league, r["class"], r.attribute) for r in got} == groups.keys()
    for r in got:
        values = groups[(r.league, r["class"], r.attribute)]
        assert r.n == len(values)
        for q, est in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(values, est, q)
