"""Alerts for daily files that have not landed when their day ends, kept current by a stream.

Each batch stores the first and last landing of every feed and day it saw, in a folder of its own.
Alerts follow from all of these folders together, so neither the order of arrival nor a batch
that runs twice changes them. The clock is the newest landing seen, not the machine's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake import schemas as S
from ladderlake.functions import file_date, parent_folder
from ladderlake.operators.joins import materialize
from ladderlake.plans.loads import clear_days, path_exists, write_days
from ladderlake.session import new_run_dir
from ladderlake.streaming.landings import _read_stream, _run, _table_glob

ALERT = "league string, feed string, date date, landed_at timestamp"
LANDED = "league string, feed string, date date, first timestamp, last timestamp, batch bigint"
TABLES = {"ladder_files": S.LADDER_FILES, "price_lines": S.PRICE_LINES, "currency_lines": S.CURRENCY_LINES}


def _deadline(date: str) -> F.Column:
    """00:00 UTC of the next day, whatever the session's time zone."""
    return F.timestamp_micros((F.unix_date(date).cast("long") + 1) * 86_400_000_000)


def overdue_feeds(landed: DataFrame, now) -> DataFrame:
    """``league, feed, date, landed_at``: what had not landed at its deadline, up to ``now``.

    ``landed``: ``league, feed, date, first``. Every feed that a league has is due on each day from
    the league's first to its last file. ``landed_at`` is null while nothing has landed.
    """
    spans = landed.groupBy("league").agg(F.min("date").alias("start"), F.max("date").alias("end"), F.collect_set("feed").alias("feeds"))
    due = spans.select("league", F.explode("feeds").alias("feed"), F.sequence("start", "end").alias("dates")).select("league", "feed", F.explode("dates").alias("date"))
    known = landed.groupBy("league", "feed", "date").agg(F.min("first").alias("landed_at"))
    return due.join(known, ["league", "feed", "date"], "left").where(
        (_deadline("date") <= F.lit(now)) & (F.col("landed_at").isNull() | (F.col("landed_at") >= _deadline("date"))))


def apply_landing_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Record a batch's landings, then raise and close the alerts of the leagues that they affect."""
    spark, seen, target = batch.sparkSession, f"{out}/landings", f"{out}/alerts"
    landed = batch.withColumn("date", file_date("file_name")).where(F.col("date").isNotNull()).groupBy("league", "feed", "date").agg(
        F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))
    landed.write.mode("overwrite").parquet(f"{seen}/batch={batch_id}")
    every = spark.read.schema(LANDED).parquet(seen)
    clock = every.agg(F.max("last").alias("now"), F.max(F.when(F.col("batch") < batch_id, F.col("last"))).alias("before")).first()
    if clock["now"] is None:
        return
    # The clock can also pass the last deadline of leagues that this batch has no files of.
    moved = F.lit(True) if clock["before"] is None else (F.col("batch") >= batch_id) | (_deadline("end") > F.lit(clock["before"]))
    leagues = materialize(every.groupBy("league").agg(F.max("batch").alias("batch"), F.max("date").alias("end")).where(moved).select("league"))
    alerts = materialize(overdue_feeds(every.join(leagues, "league", "left_semi"), clock["now"]))
    if path_exists(spark, target):
        closed = spark.read.schema(ALERT).parquet(target).join(leagues, "league", "left_semi").join(alerts, "league", "left_anti").select("league").distinct()
        clear_days(spark, target, alerts.schema, ["league"], [tuple(r) for r in closed.collect()])
    write_days(alerts, target, ["league"])


def run_missing_feed_stream(spark: SparkSession, sources: dict[str, str], out: str, files_per_trigger: int | None = None) -> DataFrame:
    """Process all landed rows not yet processed and return the alerts.

    ``sources`` gives the path or pattern of each landed table, by its name. Restarting with the
    same ``out`` goes on where the last run stopped.
    """
    def files(table: str, path: str) -> DataFrame:
        feed = F.lit("build") if table == "ladder_files" else parent_folder("file_name")
        return _read_stream(spark, path, TABLES[table], None, files_per_trigger).select("league", "file_name", "landed_at", feed.alias("feed"))

    stream = reduce(DataFrame.union, (files(table, path) for table, path in sources.items()))
    _run(stream, lambda batch, epoch: apply_landing_batch(batch, epoch, out), f"{out}/_checkpoint")
    if not path_exists(spark, f"{out}/alerts"):
        return spark.createDataFrame([], ALERT)
    return spark.read.schema(ALERT).parquet(f"{out}/alerts")


def stream_missing_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Stream all three landed tables under ``root`` into fresh alerts."""
    return run_missing_feed_stream(spark, {table: _table_glob(root, table) for table in TABLES}, new_run_dir(spark, "alerts"))


STREAM_MISSING_FEEDS_SQL = r"""
WITH files AS (
    SELECT league, 'build' AS feed, file_name, landed_at FROM ladder_files
    UNION ALL SELECT league, regexp_extract(file_name, '([^/]+)/[^/]+$', 1), file_name, landed_at FROM price_lines
    UNION ALL SELECT league, regexp_extract(file_name, '([^/]+)/[^/]+$', 1), file_name, landed_at FROM currency_lines
),
dated AS (
    SELECT *, try_strptime(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})\.json$', 1), '%Y-%m-%d')::DATE AS date FROM files
),
landed AS (SELECT league, feed, date, min(landed_at) AS landed_at, max(landed_at) AS last FROM dated WHERE date IS NOT NULL GROUP BY ALL),
days AS (SELECT league, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM landed GROUP BY league)
SELECT league, feed, date, l.landed_at
FROM days JOIN (SELECT DISTINCT league, feed FROM landed) USING (league) LEFT JOIN landed l USING (league, feed, date)
WHERE ((date + 1)::TIMESTAMP AT TIME ZONE 'UTC') <= (SELECT max(last) FROM landed)
  AND (l.landed_at IS NULL OR l.landed_at >= ((date + 1)::TIMESTAMP AT TIME ZONE 'UTC'))"""
