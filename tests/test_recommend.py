"""Recommendations beat plain popularity on items held out from made-up characters."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from ladderlake.operators.numbering import number_rows
from ladderlake.plans.recommend import recommend_from, recommend_items


def test_held_out_items_are_found_more_often_than_by_popularity(spark):
    """Two leagues of made-up characters; each follows one of four styles with items of its own."""
    rng, rows, held = random.Random(5), [], {}
    for league in ("A", "B"):
        for c in range(200):
            style = [f"{league}{c % 4}-{i}" for i in range(8)]
            worn = rng.sample(style, 5) + [f"{league}-common{i}" for i in range(3) if rng.random() < 0.7]
            held[league, f"c{c}"] = worn[0]
            rows += [(league, f"c{c}", item, rng.randint(1, 5)) for item in worn[1:]]
    worn = spark.createDataFrame(rows, "league string, character_id string, item_name string, days int")
    found, own, popular = defaultdict(list), defaultdict(set), defaultdict(Counter)
    for league, character, item, _ in rows:
        own[league, character].add(item)
        popular[league][item] += 1
    for r in recommend_from(worn, k=3).orderBy("rank").collect():
        found[r["league"], r["character_id"]].append(r["item_name"])
    assert found.keys() == held.keys() and all(len(items) == 3 and not own[who] & set(items) for who, items in found.items())
    hits = sum(held[who] in items for who, items in found.items())
    plain = sum(held[who] in [i for i, _ in popular[who[0]].most_common() if i not in own[who]][:3] for who in held)
    assert hits > 0.5 * len(held) > 2 * plain


def test_recommendations_from_landed_tables(spark, tables):
    rows = recommend_items(spark, f"{tables}/odd").collect()
    assert rows and {r["rank"] for r in rows} == {1, 2, 3, 4, 5} and len({(r["league"], r["character_id"], r["item_name"]) for r in rows}) == len(rows)
    assert recommend_from(spark.createDataFrame([], "league string, character_id string, item_name string, days int")).count() == 0


def test_rows_are_numbered_without_gaps(spark):
    numbered = number_rows(spark.range(1000).repartition(7), "n").collect()
    assert [(r["id"], r["n"]) for r in sorted(numbered)] == [(i, i) for i in range(1000)]
