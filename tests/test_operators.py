"""Column helpers and decoders on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ladderlake.functions import (
    date_key,
    file_date,
    integer_key,
    league_code,
    parent_folder,
    prefix_sums,
    round_half_away,
    safe_get,
    surrogate_key,
)
from ladderlake.operators.decode import explode_postings
from ladderlake.operators.quantiles import exact_percentiles
from ladderlake.plans.staging import roster_rows, skill_damage_rows
from ladderlake.sources.landed import with_reason


def test_file_date_and_folders(spark):
    rows = spark.createDataFrame(
        [("build/PL1/build_2024-01-05.json",), ("build/PL1/build_latest.json",),
         ("economy/PL1/unique_jewel/unique_jewel_2024-02-30.json",), ("economy/PL1/map/map_2024-02-29.json",)],
        "f string")
    got = rows.select(file_date("f").alias("d"), parent_folder("f").alias("p"), league_code("f").alias("c")).collect()
    assert [r.d for r in got] == [dt.date(2024, 1, 5), None, None, dt.date(2024, 2, 29)]
    assert [r.p for r in got] == ["PL1", "PL1", "unique_jewel", "map"]
    assert {r.c for r in got} == {"PL1"}


def test_surrogate_key_matches_md5_with_nulls_as_empty(spark):
    rows = spark.createDataFrame([("Kiri", "acc"), ("kiri", "acc"), ("Äß", None), (None, None)], "n string, a string")
    got = [r.k for r in rows.select(surrogate_key("n", "a").alias("k")).collect()]
    expected = [hashlib.md5(f"{n or ''}-{a or ''}".encode()).hexdigest()
                for n, a in [("Kiri", "acc"), ("kiri", "acc"), ("Äß", None), (None, None)]]
    assert got == expected


def test_round_half_away_and_date_key(spark):
    rows = spark.createDataFrame([(2.5,), (0.4,), (-2.5,), (None,), (650.5,)], "x double")
    got = [r.r for r in rows.select(round_half_away("x").alias("r")).collect()]
    assert [None if v is None else int(v) for v in got] == [3, 0, -3, None, 651]
    d = spark.createDataFrame([(dt.date(2024, 1, 7),)], "d date").select(date_key("d").alias("k")).first().k
    assert d == 20240107


def test_safe_get_and_integer_key(spark):
    rows = spark.createDataFrame([(["a", "b"], 1), (["a", "b"], 2), (["a", "b"], -1), (None, 0), (["a"], None)],
                                 "arr array<string>, i bigint")
    assert [r.v for r in rows.select(safe_get("arr", "i").alias("v")).collect()] == ["b", None, None, None, None]
    keys = spark.createDataFrame([("12",), ("-3",), ("x1",), ("99999999999",), (" 4",)], "k string")
    assert [r.v for r in keys.select(integer_key("k").alias("v")).collect()] == [12, -3, None, None, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.integers(min_value=0, max_value=400), max_size=30), max_size=6))
def test_postings_decode_inverts_encoding(spark, position_sets):
    """Encoding ascending positions as gaps and decoding them gives the positions back."""
    postings, expected = {}, []
    for key, positions in enumerate(position_sets):
        ordered = sorted(set(positions))
        postings[str(key)] = [b - a for a, b in zip([0] + ordered, ordered)]
        expected += [(key, i, p) for i, p in enumerate(ordered)]
    df = spark.createDataFrame([(1, postings)], "doc int, u map<string, array<bigint>>")
    got = explode_postings(df, ["doc"], "u").select("key", "list_index", "player_id").collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_prefix_sums_skip_nulls(spark):
    df = spark.createDataFrame([([36, 155],), ([1, None, 2],), ([],), (None,)], "g array<bigint>")
    assert [r.p for r in df.select(prefix_sums("g").alias("p")).collect()] == [[36, 191], [1, 1, 3], [], None]


def _doc(**fields) -> str:
    return json.dumps(fields)


@settings(max_examples=20, deadline=None)
@given(st.integers(min_value=0, max_value=12), st.integers(min_value=0, max_value=15), st.booleans())
def test_roster_has_exactly_size_of_names_rows(spark, n_names, n_levels, null_accounts):
    # Made-up roster arrays of unequal lengths, for the test only.
    body = _doc(names=[f"c{i}" for i in range(n_names)], accounts=None if null_accounts else ["a0"],
                classes=[0] * n_levels, levels=list(range(n_levels)), life=[], energyShield=None, delveSolo=[5])
    docs = spark.createDataFrame([("L", dt.date(2024, 1, 1), body)], "league string, date date, body string")
    rows = roster_rows(docs).orderBy("player_id").collect()
    assert len(rows) == n_names
    for r in rows:
        assert r.level == (r.player_id if r.player_id < n_levels else None)
        assert r.life is None and r.energy_shield is None
        assert r.account_name == (None if null_accounts or r.player_id > 0 else "a0")


def test_skill_damage_rounding_and_short_tuples(spark):
    body = _doc(skillDetails=[
        {"name": "Arc", "dps": {"0": [650.5], "1": [None, 2.4], "x": [1]}},
        {"name": "Volley", "dps": {"2": []}},
        {"name": "Empty", "dps": None},
    ])
    docs = spark.createDataFrame([("L", dt.date(2024, 1, 1), body)], "league string, date date, body string")
    got = {(r.name, r.player_id): (r.dps, r.physical_percentage, r.dps_type_id)
           for r in skill_damage_rows(docs).collect()}
    assert got == {("Arc", 0): (651, None, None), ("Arc", 1): (None, 2, None), ("Volley", 2): (None, None, None)}


def test_document_reason_order(spark):
    keys = ["names", "accounts", "classes", "levels", "life", "energyShield", "delveSolo", "classNames",
            "uniqueItems", "activeSkills", "allSkills", "keystones", "masteries", "uniqueItemUse",
            "activeSkillUse", "allSkillUse", "keystoneUse", "masteryUse", "skillDetails"]
    full = {k: None for k in keys}
    no_names_case = {("Names" if k == "names" else k): None for k in keys}
    bodies = [
        (json.dumps(full), dt.date(2024, 1, 1)),
        (json.dumps(full), None),
        (json.dumps(full)[:40], dt.date(2024, 1, 1)),
        ("[1, 2]", dt.date(2024, 1, 1)),
        (json.dumps({k: v for k, v in full.items() if k not in ("levels", "masteries")}), dt.date(2024, 1, 1)),
        (json.dumps(no_names_case), dt.date(2024, 1, 1)),
    ]
    df = spark.createDataFrame(bodies, "body string, date date")
    got = [r.reason for r in with_reason(df).select("reason").collect()]
    assert got == ["ok", "no_date", "bad_json", "bad_json", "missing_key:levels", "missing_key:names"]


def test_dictionary_lookup_uses_same_document(spark):
    day1 = _doc(names=["A", "B"], accounts=["x", "y"], classes=[1, 5], classNames=["Mage", "Ranger"])
    day2 = _doc(names=["A"], accounts=["x"], classes=[0], classNames=["Ranger", "Mage"])
    docs = spark.createDataFrame([("L", dt.date(2024, 1, 1), day1), ("L", dt.date(2024, 1, 2), day2)],
                                 "league string, date date, body string")
    got = {(r.date.day, r.player_id): r["class"] for r in roster_rows(docs, with_class=True).collect()}
    assert got == {(1, 0): "Ranger", (1, 1): None, (2, 0): "Ranger"}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(min_value=-5, max_value=40)),
                min_size=1, max_size=120))
def test_exact_percentiles_match_numpy(spark, rows):
    import numpy as np

    from ladderlake.operators.quantiles import exact_percentiles

    df = spark.createDataFrame([(g, float(v)) for g, v in rows] + [("a", None)], "g string, v double").repartition(3)
    got = {r.g: (r.p25, r.p50, r.p90) for r in exact_percentiles(df, ["g"], "v", {"p25": 0.25, "p50": 0.5,
                                                                                   "p90": 0.9}).collect()}
    expected = {}
    for key in {g for g, _ in rows}:
        values = np.array([v for g, v in rows if g == key], dtype=float)
        expected[key] = tuple(float(np.percentile(values, q, method="linear")) for q in (25, 50, 90))
    assert got.keys() == expected.keys()
    for key, want in expected.items():
        assert got[key] == pytest.approx(want)


def test_zip_parallel_pads_and_cuts(spark):
    from pyspark.sql import functions as F

    from ladderlake.operators.decode import zip_parallel

    df = spark.createDataFrame([(["a", "b", "c"], [1], [7, 8, 9, 10], None)],
                               "n array<string>, x array<bigint>, y array<bigint>, z array<bigint>")
    zipped = df.select(F.inline(zip_parallel(F.col("n"), "pos", "name", {"x": F.col("x"), "y": F.col("y"),
                                                                         "z": F.col("z")})))
    assert [tuple(r) for r in zipped.collect()] == [(0, "a", 1, 7, None), (1, "b", None, 8, None),
                                                   (2, "c", None, 9, None)]


def test_prefix_sums_of_a_long_list(spark):
    sums = spark.range(1).select(prefix_sums(F.array_repeat(F.lit(2), 16_000)).alias("p")).first()["p"]
    assert sums == list(range(2, 32_001, 2))


def test_percentiles_do_not_depend_on_reused_exchanges(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = exact_percentiles(df, ["g"], "v", {"half": 0.5}).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert {r["g"]: r["half"] for r in rows} == {0: 499.5, 1: 499.0, 2: 500.0}
