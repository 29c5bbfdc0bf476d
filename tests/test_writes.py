"""Landing writers: partitioned output, reruns replace instead of append, rejects quarantined."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest

from ladderlake import schemas as S
from ladderlake.operators.joins import read_partitions, store
from ladderlake.plans import landing, prices

FOLDER = "odd"


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _partition_dirs(path: str, depth: int) -> set[str]:
    found = set()
    for current, dirs, _ in os.walk(path):
        rel = os.path.relpath(current, path)
        if rel != "." and rel.count(os.sep) == depth - 1 and all("=" in p for p in rel.split(os.sep)):
            found.add(rel)
    return found


def test_ladder_landing_is_idempotent_and_quarantines(spark, tables, tmp_path):
    root, out = f"{tables}/{FOLDER}", str(tmp_path / "landed")
    report = landing.write_ladder_landing(spark, root, out).collect()
    first = _rows(spark.read.parquet(f"{out}/documents"))
    landing.write_ladder_landing(spark, root, out)
    assert _rows(spark.read.parquet(f"{out}/documents")) == first
    accepted = {r.file_name for r in report if r.status == "accepted"}
    assert {r.file_name for r in spark.read.parquet(f"{out}/documents").select("file_name").collect()} == accepted
    assert all(p.startswith("league=") for p in _partition_dirs(f"{out}/documents", 2))
    quarantined = spark.read.parquet(f"{out}/quarantine").collect()
    reasons = {(r.file_name, r.landed_at): r.reason for r in landing.validate_ladder_files(spark, root).collect()}
    assert {(r.file_name, r.landed_at) for r in quarantined} == {k for k, v in reasons.items() if v != "ok"}
    assert all(r.reason == reasons[(r.file_name, r.landed_at)] for r in quarantined)


def test_price_and_currency_landing_replace_partitions(spark, tables, tmp_path):
    root = f"{tables}/{FOLDER}"
    for write, read, name in ((landing.write_price_feeds, landing.land_price_feeds, "prices"),
                              (landing.write_currency_feeds, landing.land_currency_feeds, "currency")):
        out = str(tmp_path / name)
        write(spark, root, out)
        write(spark, root, out)
        stored = spark.read.parquet(out)
        expected = read(spark, root)
        assert stored.count() == expected.count()
        assert _rows(stored.select(*expected.columns)) == _rows(expected)
        assert all(p.startswith("feed=") for p in _partition_dirs(out, 3))


def test_sections_land_as_json_values_by_section(spark, tables, tmp_path):
    root, out = f"{tables}/{FOLDER}", str(tmp_path / "sections")
    landing.write_ladder_sections(spark, root, out)
    stored = landing.write_ladder_sections(spark, root, out)
    expected = landing.split_ladder_sections(spark, root)
    assert _rows(stored.select(*expected.columns)) == _rows(expected)
    sections = {p.split(os.sep)[0] for p in _partition_dirs(out, 3)}
    assert sections == {f"section={s}" for s in [r.section for r in expected.select("section").distinct().collect()]}
    # A line of the landed text is the value itself, not a string that holds it.
    line = spark.read.text(f"{out}/section=classnames").first()["value"]
    assert isinstance(json.loads(line), list)


def test_sections_of_every_kind_are_told_apart(spark, tmp_path):
    values = {k: [1, None] for k in S.DOCUMENT_KEYS}  # made up for the test
    values |= {"classNames": "[1, 2]", "uniqueItems": None, "keystones": "null", "masteries": {}, "allSkills": 5, "skillDetails": {"a": {"b": 1}, "c": 2}}
    row = ("build/PL1/build_2024-01-05.json", "2024", dt.datetime(2024, 1, 5), json.dumps(values, indent=1))
    spark.createDataFrame([row], S.LADDER_FILES).write.parquet(f"{tmp_path}/ladder_files.parquet")
    report = landing.landed_section_report(spark, str(tmp_path), f"{tmp_path}/out").collect()
    got = {r.section: (r.kind, r.members) for r in report}
    assert {r.league for r in report} == {"2024"}
    assert got["build_dims"] == ("object", 7) and got["activeskills"] == ("array", 2)
    assert got["classnames"] == got["keystones"] == got["allskills"] == ("other", None)
    assert got["uniqueitems"] == ("null", None) and got["masteries"] == ("object", 0) and got["skilldetails"] == ("object", 2)


def test_stored_partitions_are_listed_in_one_job(spark, tmp_path):
    rows = spark.sql("""SELECT concat('feed', f) AS feed, concat('league', l) AS league, date_add(DATE '2024-01-01', int(d)) AS date, 1 AS n
                        FROM range(2) a(f), range(2) b(l), range(3) c(d)""")
    threshold = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    usual = spark.conf.get(threshold)
    spark.conf.set(threshold, "2")
    try:
        store(rows, str(tmp_path / "t"), "feed", "league", "date")
        spark.sparkContext.setJobGroup("listing", "read the stored partitions")
        stored = read_partitions(spark, rows.schema, str(tmp_path / "t"), "feed", "league", "date").select(rows.columns)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("listing")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set(threshold, usual)
    assert len(jobs) == 1
    assert _rows(stored) == _rows(rows)


def test_a_table_without_rows_is_stored_and_read(spark, tmp_path):
    nothing = spark.createDataFrame([], "league string, date date, n int")
    assert store(nothing, str(tmp_path / "t"), "league", "date").collect() == []
    assert store(nothing, str(tmp_path / "t"), "league", "date").columns == ["league", "date", "n"]
