"""Missing-feed alerts are the same in any order of arrival and after restarts, as plain SQL over all tables gives them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from ladderlake.streaming import alerts
from tests.compare import assert_same_rows


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_after_restarts_in_any_order(spark, tables, tmp_path, seed):
    root, out = f"{tables}/odd", str(tmp_path / "out")
    pieces = []
    for table in alerts.TABLES:
        rows = spark.read.parquet(f"{root}/{table}.parquet").select("file_name", "league", "landed_at")
        rows = rows.withColumn("piece", F.pmod(F.xxhash64("file_name", "landed_at", F.lit(seed)), F.lit(3)))
        for piece in range(3):
            rows.where(F.col("piece") == piece).coalesce(1).write.parquet(f"{tmp_path}/pending/{table}/{piece}")
            pieces.append((table, piece))
        spark.createDataFrame([], alerts.TABLES[table]).write.parquet(f"{tmp_path}/{table}/none")
    random.Random(seed).shuffle(pieces)
    sources = {table: f"{tmp_path}/{table}" for table in alerts.TABLES}
    for some in (pieces[:2], pieces[2:5], pieces[5:], []):
        for table, piece in some:
            spark.read.parquet(f"{tmp_path}/pending/{table}/{piece}").write.parquet(f"{tmp_path}/{table}/{piece}")
        found = alerts.run_missing_feed_stream(spark, sources, out, files_per_trigger=1)
    assert assert_same_rows(found, root, alerts.STREAM_MISSING_FEEDS_SQL) > 0


def test_an_alert_is_raised_and_closed(spark, tmp_path):
    """Made-up landings: one price file comes two days late; another league is silent meanwhile."""
    def land(name: str, *files: tuple[str, str, str]) -> list[tuple]:
        rows = spark.createDataFrame(files, "league string, file_name string, landed string")
        rows.select("league", "file_name", F.col("landed").cast("timestamp").alias("landed_at")).write.parquet(f"{tmp_path}/price_lines/{name}")
        found = alerts.run_missing_feed_stream(spark, {"price_lines": f"{tmp_path}/price_lines"}, f"{tmp_path}/out")
        return sorted((r["league"], r["feed"], r["date"].day, r["landed_at"] and r["landed_at"].day) for r in found.collect())

    at = "economy/x/{}/{}_2024-01-0{}.json".format
    assert land("a", ("A", at("map", "map", 1), "2024-01-01 00:05"), ("A", at("gem", "gem", 2), "2024-01-02 00:05")) == [("A", "gem", 1, None)]
    assert land("b", ("B", at("map", "map", 4), "2024-01-04 00:05")) == [("A", "gem", 1, None), ("A", "map", 2, None)]
    assert land("c", ("A", at("map", "map", 2), "2024-01-02 09:00"), ("A", at("gem", "gem", 1), "2024-01-03 07:00")) == [("A", "gem", 1, 3)]
    assert land("d", ("A", at("gem", "gem", 1), "2024-01-01 07:00")) == []
