"""Incremental loads, backfills, replays and streams reach the same state as a full build."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ladderlake.functions import file_date
from ladderlake.plans import loads, star
from ladderlake.plans.staging import documents

FOLDER = "odd"
CHARACTER_COLUMNS = ["league", "date_id", "player_id", "character_id", "class", "level", "life", "energy_shield",
                     "delve_depth", "main_dps_skill", "dps"]


def _rows(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def _write_table(df, root: str, name: str) -> None:
    df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def _ladder(spark, tables):
    return spark.read.parquet(f"{tables}/{FOLDER}/ladder_files.parquet")


def test_incremental_main_skill_equals_full_build(spark, tables, tmp_path):
    ladder = _ladder(spark, tables)
    days = sorted(r.d for r in ladder.select(file_date("file_name").alias("d")).where("d is not null").distinct().collect())
    target = str(tmp_path / "main_skill")
    for cut in (days[2], days[5], days[-1], days[-1]):
        root = str(tmp_path / f"landed-{cut}")
        _write_table(ladder.where(file_date("file_name") <= F.lit(cut)), root, "ladder_files")
        loads.load_main_skill_by_day(spark, root, target)
    full = star.main_skill_by_day(spark, f"{tables}/{FOLDER}")
    columns = ["league", "date", "player_id", "character_id", "main_dps_skill", "dps"]
    assert _rows(spark.read.parquet(target), columns) == _rows(full, columns)


def test_incremental_inventory_equals_full_build(spark, tables, tmp_path):
    root_all = f"{tables}/{FOLDER}"
    items = star.dim_items(spark, root_all)
    ladder = _ladder(spark, tables)
    target = str(tmp_path / "inventory")
    for i, cut in enumerate((dt.date(2024, 1, 4), dt.date(2024, 1, 8), dt.date(2024, 12, 31))):
        root = str(tmp_path / f"landed-{i}")
        _write_table(ladder.where(file_date("file_name") <= F.lit(cut)), root, "ladder_files")
        loads.load_fct_inventory(spark, root, target, items)
    columns = ["league", "date_id", "item_id", "character_id"]
    assert _rows(spark.read.parquet(target), columns) == _rows(star.fct_inventory(spark, root_all), columns)


def test_daily_transform_decodes_changed_days_only(spark, tables, tmp_path):
    ladder, out = _ladder(spark, tables), str(tmp_path / "star")
    days = sorted({r.date for r in documents(spark, f"{tables}/{FOLDER}").select("date").collect()})
    roots = [str(tmp_path / name) for name in ("early", "late")]
    for root in roots:
        _write_table(spark.read.parquet(f"{tables}/{FOLDER}/price_lines.parquet"), root, "price_lines")
    _write_table(ladder.where(file_date("file_name") < F.lit(days[-1])), roots[0], "ladder_files")
    # Later the last day arrives, and a broken landing withdraws the first one.
    broken = ladder.where(file_date("file_name") == F.lit(days[0])).limit(1).withColumns(
        {"body": F.lit("{"), "landed_at": F.lit(dt.datetime(2030, 1, 1))})
    _write_table(ladder.unionByName(broken), roots[1], "ladder_files")
    loads.publish_star_schema(spark, roots[0], out)
    before = loads.fact_days(spark, out).collect()
    loads.publish_star_schema(spark, roots[0], out)
    assert _rows(loads.fact_days(spark, out), ["table_name", "league", "date_id", "rows"]) == Counter(tuple(r)[:4] for r in before)
    for _ in range(2):
        loads.publish_star_schema(spark, roots[1], out)
        stored = spark.read.parquet(f"{out}/characters_with_class")
        expected = star.characters_with_class(spark, roots[1])
        assert _rows(stored, expected.columns) == _rows(expected, expected.columns)
        fact = spark.read.parquet(f"{out}/fct_characters")
        assert _rows(fact, CHARACTER_COLUMNS) == _rows(star.fct_characters(spark, roots[1]), CHARACTER_COLUMNS)


def test_days_share_a_folder_by_month_and_are_replaced_alone(spark, tmp_path):
    target = str(tmp_path / "t")
    first = spark.sql("SELECT 'a' AS league, date_add(DATE '2024-01-01', int(id)) AS date, 1 AS n FROM range(60)")
    loads.replace_days(first, first, target)
    assert len(list((tmp_path / "t").glob("league=*/*"))) == 2
    days = first.where("date IN (DATE '2024-01-05', DATE '2024-01-06')")
    stored = loads.replace_days(days.where("day(date) = 5").withColumn("n", F.lit(2)), days, target)
    expected = Counter((r.league, r.date, 2 if (r.date.month, r.date.day) == (1, 5) else 1) for r in first.collect() if (r.date.month, r.date.day) != (1, 6))
    assert _rows(stored, first.columns) == expected
    # A month that loses all of its days is emptied too.
    assert _rows(loads.replace_days(first.limit(0), first.where("month(date) = 1"), target), first.columns) == Counter(
        {k: n for k, n in expected.items() if k[1].month == 2})


def test_newer_days_are_appended_by_month(spark, tmp_path):
    days = spark.sql("SELECT 'a' AS league, date_add(DATE '2024-01-01', int(id)) AS date FROM range(60)")
    for last in ("2024-01-20", "2024-02-20", "2024-02-20"):
        landed = days.where(F.col("date") <= F.lit(last).cast("date"))
        stored = loads.load_newer_days(spark, lambda newer: newer(landed) if newer else landed, str(tmp_path / "t"), "date")
        assert _rows(stored, days.columns) == _rows(landed, days.columns)
    assert len(list((tmp_path / "t").glob("league=*/*"))) == 2


def _arrive(spark, table, folder: str, pieces: int, seed: int) -> list[str]:
    """Split a landed table into shuffled pieces; return their paths in arrival order."""
    rows = table.withColumn("_piece", (F.rand(seed) * pieces).cast("int"))
    order = list(range(pieces))
    random.Random(seed).shuffle(order)
    paths = []
    for i, piece in enumerate(order):
        path = f"{folder}/part-{i:03d}"
        rows.where(F.col("_piece") == piece).drop("_piece").write.parquet(path)
        paths.append(path)
    return paths
