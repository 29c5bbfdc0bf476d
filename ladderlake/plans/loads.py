"""Loads: full builds, incremental appends by newer days, backfills and replays.

Tables are stored as Parquet by league and month, sorted by day: opening a file takes far longer
than writing a day's rows, so a folder for each day would set the time of a load. A load replaces
the rows of the days it brings and leaves those of every other day as they are. A month that must
become empty is overwritten with an empty dataset, since dynamic overwrite never touches a
partition for which the new result has no rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladderlake import schemas as S
from ladderlake.functions import date_from_key
from ladderlake.operators.joins import materialize
from ladderlake.plans.landing import price_rows
from ladderlake.plans.staging import stage_price_lines, stage_roster_from, staged_price_lines
from ladderlake.plans.star import (
    FCT_CHARACTERS_CTE,
    INVENTORY_USES_CTE,
    ITEM_DIMENSION_SQL,
    calendar_span,
    characters_with_class_from,
    dim_characters_from,
    dim_date_from,
    dim_items_from,
    fct_characters_from,
    fct_characters_from_docs,
    fct_global_prices_from,
    fct_inventory_from,
    item_uses_from,
    main_skill_by_day_from,
    priced_uses,
)
from ladderlake.session import new_run_dir
from ladderlake.sources.landed import (
    LADDER_VERDICTS_SQL,
    accepted_documents,
    current_lines,
    read_ladder_files,
    read_price_lines,
    validate_landings,
)

#: How the tables of this module are partitioned.
BY_MONTH = ["league", "month"]

# Characters that Spark escapes in partition folder names (as %XX), so paths match its writer.
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^') | {chr(c) for c in range(0x20)}


def partition_value(value: str) -> str:
    """A partition value as Spark spells it in a folder name."""
    return "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in value)


def partition_path(root: str, parts: Iterable[tuple[str, object]]) -> str:
    return root.rstrip("/") + "".join(f"/{k}={partition_value(str(v))}" for k, v in parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds data, on any Hadoop file system."""
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def write_days(df: DataFrame, path: str, partition_cols: list[str], order: tuple[str, ...] = ()) -> None:
    """Replace the partitions present in ``df`` and leave all others untouched.

    Rows are sorted by ``order`` in each file, so that readers can skip parts of it.
    """
    (df.repartition(*partition_cols).sortWithinPartitions(*partition_cols, *order).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def clear_days(spark: SparkSession, path: str, schema: T.StructType, partition_cols: list[str],
               days: list[tuple]) -> None:
    """Overwrite each listed partition with an empty dataset."""
    data_schema = T.StructType([f for f in schema.fields if f.name not in partition_cols])
    for day in days:
        target = partition_path(path, zip(partition_cols, day))
        spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(target)


def month_of(day: Column | str) -> Column:
    """The first day of a date's month, which names its partition."""
    return F.trunc(day, "MM").alias("month")


def load_newer_days(spark: SparkSession, build, target: str, day_col: str,
                    full_refresh: bool = False) -> DataFrame:
    """Incremental load: append only days after the target's latest day per league.

    ``build(restrict)`` returns the new rows; ``restrict`` (or None) maps the landed rows (with
    ``league`` and ``date``) to those still to load and is applied before documents are parsed,
    so older days are never decoded. An empty or missing target loads everything;
    ``full_refresh`` rebuilds all days.
    """
    def stored(rows: DataFrame, mode: str) -> DataFrame:
        by_month = rows.withColumn("month", month_of("date" if day_col == "date" else date_from_key(day_col)))
        (by_month.repartition(*BY_MONTH).sortWithinPartitions(*BY_MONTH, day_col).write.mode(mode).option("partitionOverwriteMode", "static")
         .partitionBy(*BY_MONTH).parquet(target))
        return spark.read.schema(by_month.schema).parquet(target).select(rows.columns)

    if full_refresh or not path_exists(spark, target):
        return stored(build(None), "overwrite")
    marks = spark.read.parquet(target).groupBy(F.col("league").cast("string").alias("league")).agg(F.max(day_col).alias("_mark"))
    if day_col != "date":
        marks = marks.withColumn("_mark", date_from_key("_mark"))
    marks = materialize(marks)
    return stored(build(lambda df: df.join(marks, "league", "left").where(
        F.col("_mark").isNull() | (F.col("date") > F.col("_mark"))).drop("_mark")), "append")


def _documents(spark: SparkSession, root: str, restrict=None) -> DataFrame:
    ladder = read_ladder_files(spark, root)
    return accepted_documents(ladder if restrict is None else restrict(ladder))


def load_main_skill_by_day(spark: SparkSession, root: str, target: str, full_refresh: bool = False) -> DataFrame:
    """Incrementally load each character's main skill per day into ``target``."""
    return load_newer_days(spark, lambda f: main_skill_by_day_from(_documents(spark, root, f)), target, "date",
                           full_refresh)


def load_fct_inventory(spark: SparkSession, root: str, target: str, items: DataFrame,
                       full_refresh: bool = False) -> DataFrame:
    """Incrementally load the inventory fact into ``target`` against a fixed item dimension."""
    return load_newer_days(spark, lambda f: fct_inventory_from(_documents(spark, root, f), items), target,
                           "date_id", full_refresh)


def replace_days(rows: DataFrame, days: DataFrame, path: str, order: tuple[str, ...] = (), together: bool = False) -> DataFrame:
    """Replace the ``days`` (``league, date``) of a stored table by ``rows``; returns the whole table.

    Other days keep their rows, and a day without rows is emptied. With ``together`` the rows of a
    month already lie together, as those of a table stored by month do, and a new table is written
    without a shuffle.
    """
    spark, columns = days.sparkSession, rows.columns
    rows, months = rows.withColumn("month", month_of("date")), days.select("league", month_of("date")).distinct()
    stored = spark.read.schema(rows.schema)
    if path_exists(spark, path):
        others = stored.parquet(path).join(months, BY_MONTH, "left_semi").join(days, ["league", "date"], "left_anti")
        filled = materialize(rows.unionByName(others))
        write_days(filled, path, BY_MONTH, ("date", *order))
    else:
        (rows if together else rows.repartition(*BY_MONTH)).sortWithinPartitions(*BY_MONTH, "date", *order).write.mode("append").partitionBy(
            *BY_MONTH).parquet(path)  # the folder of a load that brought nothing may be there
        filled = stored.parquet(path)
    empty = months.join(filled.select(BY_MONTH).distinct(), BY_MONTH, "left_anti")
    clear_days(spark, path, rows.schema, BY_MONTH, [tuple(r) for r in empty.collect()])
    return stored.parquet(path).select(columns)


def changed_days(current: DataFrame, record: str) -> DataFrame:
    """The days (``league, date``) on which ``current`` and the landings recorded at ``record`` differ.

    Both have ``league, date, file_name, landed_at``. A load records its landings when all of its
    tables are written, so a load that stopped on the way is done again.
    """
    spark = current.sparkSession
    loaded = spark.read.schema(current.schema).parquet(record) if path_exists(spark, record) else current.limit(0)
    return materialize(current.join(loaded, current.columns, "left_anti").unionByName(loaded.join(current, current.columns, "left_anti")).select(
        "league", "date").distinct())


# ---------------------------------------------------------------- the daily transform


PUBLISHED = ["dim_characters", "dim_items", "dim_date", "fct_characters", "fct_global_prices", "fct_inventory"]


LANDING = ["league", "date", "file_name", "landed_at"]


def load_star_schema(ladder: DataFrame, lines: DataFrame, out: str) -> None:
    """Bring the star schema in ``out`` up to date with the landed documents and price lines.

    Only days with a new, corrected or withdrawn file are decoded and written again, however old
    they are. An older day of the inventory also is when the item dimension has got or lost a row
    for an item worn that day. So the tables equal a build from nothing over the same landings.

    ``ladder`` and ``lines`` are as ``read_ladder_files`` and ``read_price_lines`` give them.
    """
    spark = ladder.sparkSession
    # Bodies are checked row by row and left out of the shuffle.
    files = materialize(validate_landings(ladder).where(F.col("is_current") & (F.col("reason") == "ok") & F.col("date").isNotNull()).select(LANDING))
    days = changed_days(files, f"{out}/_loaded_documents")
    # Stored by month, so that what is decoded from them can be written as it comes.
    docs = materialize(accepted_documents(ladder.join(days, ["league", "date"], "left_semi"), by_month=True))
    roster = replace_days(stage_roster_from(docs), days, f"{out}/stage_roster", together=True)
    characters = replace_days(characters_with_class_from(docs), days, f"{out}/characters_with_class", together=True)
    main = replace_days(main_skill_by_day_from(docs), days, f"{out}/main_skill_by_day")
    uses = replace_days(item_uses_from(docs), days, f"{out}/item_uses", together=True)

    lines = lines.where(F.col("feed").isin(S.MODELLED_FEEDS) & F.col("date").isNotNull())
    price_files = materialize(lines.groupBy("league", "date", "file_name").agg(F.max("landed_at").alias("landed_at")))
    price_days = changed_days(price_files, f"{out}/_loaded_prices")
    landed = price_rows(current_lines(lines.join(price_days, ["league", "date"], "left_semi"), by_month=True))
    staged = replace_days(staged_price_lines(landed), price_days, f"{out}/stage_price_lines", together=True)

    dim_characters_from(roster).write.mode("overwrite").parquet(f"{out}/dim_characters")
    dim_items_from(staged).orderBy("item_name", "slot").write.mode("overwrite").parquet(f"{out}/dim_items")
    span = files.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    dim_date_from(spark, *calendar_span(span["first"], span["last"])).write.mode("overwrite").parquet(f"{out}/dim_date")

    def of_days(rows: DataFrame, which: DataFrame) -> DataFrame:
        # Days are few, and without a shuffle the rows of a month stay together.
        return rows.join(F.broadcast(which), ["league", "date"], "left_semi")

    def replace_fact(fact: DataFrame, which: DataFrame, table: str, order: str, together: bool = False) -> None:
        replace_days(fact.withColumn("date", date_from_key("date_id")), which, f"{out}/{table}", (order,), together)

    replace_fact(fct_global_prices_from(of_days(staged, price_days)), price_days, "fct_global_prices", "item_id", together=True)
    replace_fact(fct_characters_from(of_days(characters, days), of_days(main, days)), days, "fct_characters", "character_id")
    items, known = spark.read.parquet(f"{out}/dim_items"), f"{out}/_loaded_items"
    slots = materialize(items.where("item_name is not null").groupBy("item_name").count())
    before = spark.read.schema(slots.schema).parquet(known) if path_exists(spark, known) else slots.limit(0)
    moved = slots.join(before, slots.columns, "left_anti").unionByName(before.join(slots, slots.columns, "left_anti"))
    item_days = materialize(uses.join(moved, "item_name", "left_semi").select("league", "date").unionByName(days).distinct())
    replace_fact(priced_uses(of_days(uses, item_days), F.broadcast(items)), item_days, "fct_inventory", "character_id", together=True)

    for rows, record in ((files, "documents"), (price_files, "prices"), (slots, "items")):
        rows.write.mode("overwrite").parquet(f"{out}/_loaded_{record}")


def publish_star_schema(spark: SparkSession, root: str, out: str, views: bool = False) -> DataFrame:
    """Publish the star schema of the landed tables under ``root`` into ``out``; returns each table's number of rows.

    See :func:`load_star_schema`. With ``views`` each published table is also registered as a
    temporary view under its name.
    """
    load_star_schema(read_ladder_files(spark, root), read_price_lines(spark, root), out)
    if views:
        for t in PUBLISHED:
            spark.read.parquet(f"{out}/{t}").createOrReplaceTempView(t)
    counts = [spark.read.parquet(f"{out}/{t}").select(F.lit(t).alias("table_name")) for t in PUBLISHED]
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def fact_days(spark: SparkSession, out: str) -> DataFrame:
    """``table_name, league, date_id, rows, content`` of each day in the three published facts.

    ``content`` is equal for equal rows in any order: two sums of row hashes.
    """
    def of_table(table: str) -> DataFrame:
        fact = spark.read.parquet(f"{out}/{table}").drop("date", "month")
        hashes = [F.sum(F.xxhash64(F.lit(seed), *sorted(fact.columns)).cast("decimal(20,0)")) for seed in (1, 2)]
        return fact.groupBy("league", "date_id").agg(F.count("*").alias("rows"), F.array(*hashes).alias("content")).select(
            F.lit(table).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(of_table, ["fct_characters", "fct_global_prices", "fct_inventory"]))


def catch_up_star_schema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What late and corrected files change: a row for each fact and day, before and after they are loaded.

    The star schema is first loaded from the files that landed on their own day, then brought up
    to date with all others.
    """
    out = out or new_run_dir(spark, "catch-up")
    ladder, lines = read_ladder_files(spark, root), read_price_lines(spark, root)
    # Counted in microseconds from 1970, so that the session's time zone doesn't matter.
    on_time = F.floor(F.unix_micros("landed_at") / 86_400_000_000) == F.unix_date("date")
    load_star_schema(ladder.where(on_time), lines.where(on_time), out)
    before = materialize(fact_days(spark, out)).withColumnsRenamed({"rows": "rows_before", "content": "_before"})
    load_star_schema(ladder, lines, out)
    after = materialize(fact_days(spark, out)).withColumnsRenamed({"rows": "rows_after", "content": "_after"})
    return before.join(after, ["table_name", "league", "date_id"], "full").select(
        "table_name", "league", "date_id", F.coalesce("rows_before", F.lit(0)).alias("rows_before"), F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
        (~F.col("_before").eqNullSafe(F.col("_after"))).alias("changed"))


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Publish the star schema into a fresh folder of the work folder; one row per table."""
    return publish_star_schema(spark, root, new_run_dir(spark, "star"))


def audit_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Publish the star schema into a fresh folder and check its tables: see :func:`audit_tables`."""
    out = new_run_dir(spark, "star")
    publish_star_schema(spark, root, out)
    return audit_tables(spark, out)


def audit_tables(spark: SparkSession, out: str) -> DataFrame:
    """Count what a dashboard would trip over in the tables published in ``out``: a row per table and check.

    ``repeated_key``: rows beyond the first of each key. ``missing_character``, ``missing_item``:
    facts without their dimension row. ``missing_price``: prices that are null. Nothing is removed.
    """
    tables = {t: spark.read.parquet(f"{out}/{t}") for t in PUBLISHED}

    def counted(table: str, check: str, rows: DataFrame, all_rows, failing) -> DataFrame:
        return rows.agg(F.coalesce(all_rows, F.lit(0)).cast("long").alias("row_count"), F.coalesce(failing, F.lit(0)).cast("long").alias("failing_rows")).select(
            F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "row_count", "failing_rows")

    def repeated(table: str, *key: str) -> DataFrame:
        return counted(table, "repeated_key", tables[table].groupBy(*key).count(), F.sum("count"), F.sum(F.col("count") - 1))

    def missing(table: str, check: str, key: str, dimension: str) -> DataFrame:
        known = tables[dimension].select(key, F.lit(1).alias("_known")).distinct()
        # Counted by key first, so that the join meets each key once.
        uses = tables[table].groupBy(key).count().join(known, key, "left")
        return counted(table, check, uses, F.sum("count"), F.sum(F.when(F.col("_known").isNull(), F.col("count"))))

    checks = [
        repeated("dim_characters", "character_id"), repeated("dim_items", "item_id"),
        repeated("fct_characters", "league", "date_id", "character_id"),
        missing("fct_characters", "missing_character", "character_id", "dim_characters"),
        missing("fct_inventory", "missing_character", "character_id", "dim_characters"),
        missing("fct_inventory", "missing_item", "item_id", "dim_items"),
        missing("fct_global_prices", "missing_item", "item_id", "dim_items"),
        counted("fct_global_prices", "missing_price", tables["fct_global_prices"], F.count(F.lit(1)), F.count_if(F.col("chaosvalue").isNull())),
    ]
    return reduce(DataFrame.unionByName, checks)


# ---------------------------------------------------------------- backfill and replay


FCT_CHARACTER_COLUMNS = ["league", "date_id", "player_id", "character_id", "class", "level", "life",
                         "energy_shield", "delve_depth", "main_dps_skill", "dps"]


def _days_frame(spark: SparkSession, days: Iterable[tuple] | DataFrame | None) -> DataFrame:
    schema = T.StructType([T.StructField("league", T.StringType()), T.StructField("date", T.DateType())])
    if days is None:
        return spark.createDataFrame([], schema)
    if isinstance(days, DataFrame):
        return days.select("league", "date")
    return spark.createDataFrame([tuple(d) for d in days], schema)


def backfill_days(spark: SparkSession, root: str, target: str, loaded=None, replay=None) -> DataFrame:
    """Load the accepted days missing from ``target`` plus the replayed days; report each day.

    ``loaded`` lists (league, date) already in the target, ``replay`` the days to reload anyway
    (replay wins when both hold). Only the chosen days are decoded and overwritten; a replayed
    day whose document now yields no rows is emptied.
    """
    ladder = read_ladder_files(spark, root)
    accepted_days = validate_landings(ladder).where(
        F.col("is_current") & (F.col("reason") == "ok") & F.col("date").isNotNull()).select("league", "date").distinct()
    loaded_days = _days_frame(spark, loaded).distinct().withColumn("_loaded", F.lit(True))
    replay_days = _days_frame(spark, replay).distinct().withColumn("_replay", F.lit(True))
    chosen = (
        accepted_days.join(loaded_days, ["league", "date"], "left").join(replay_days, ["league", "date"], "left")
        .where(F.col("_replay").isNotNull() | F.col("_loaded").isNull())
        .select("league", "date", F.when(F.col("_replay"), "replay").otherwise("missing").alias("reason"))
    )
    chosen = materialize(chosen)
    # Other days' bodies are left out before the shuffle that finds current landings.
    docs = accepted_documents(ladder.join(chosen.select("league", "date"), ["league", "date"], "left_semi"))
    rows = materialize(fct_characters_from_docs(docs).withColumn("date", date_from_key("date_id")))
    replace_days(rows, chosen, target)
    counts = rows.groupBy("league", "date").agg(F.count(F.lit(1)).alias("rows"))
    return materialize(chosen.join(counts, ["league", "date"], "left").select(
        "league", "date", "reason", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def backfill_missing_days(spark: SparkSession, root: str) -> DataFrame:
    """Backfill an empty character fact in a fresh folder: every accepted day is missing."""
    return backfill_days(spark, root, new_run_dir(spark, "backfill") + "/fct_characters")


def first_acceptable_landings(ladder: DataFrame) -> DataFrame:
    """Per dated file, the earliest landing that would be accepted on its own."""
    report = validate_landings(ladder).where((F.col("reason") == "ok") & F.col("date").isNotNull())
    return report.groupBy("file_name").agg(F.min("landed_at").alias("loaded_at"))


def replay_days(spark: SparkSession, root: str, target: str, loaded: DataFrame | None = None) -> DataFrame:
    """Reload every day whose current accepted landing is newer than the landing last loaded.

    ``loaded`` has ``file_name, loaded_at``; by default each file's earliest acceptable landing.
    The day's rows of ``fct_characters`` and ``fct_inventory`` under ``target`` are replaced and
    the loaded landing per file is recorded in ``target/_loaded``.
    """
    ladder = read_ladder_files(spark, root)
    if loaded is None:
        manifest = f"{target}/_loaded"
        loaded = spark.read.parquet(manifest) if path_exists(spark, manifest) else first_acceptable_landings(ladder)
    current = validate_landings(ladder).where(
        F.col("is_current") & (F.col("reason") == "ok") & F.col("date").isNotNull())
    reload = materialize(current.join(loaded, "file_name", "left").where(
        F.col("loaded_at").isNull() | (F.col("landed_at") > F.col("loaded_at"))).select(
        "file_name", "league", "date", F.col("loaded_at").alias("old_landed_at"),
        F.col("landed_at").alias("new_landed_at")))
    docs = materialize(accepted_documents(ladder.join(reload.select("league", "date"), ["league", "date"], "left_semi")))
    replace_days(fct_characters_from_docs(docs).withColumn("date", date_from_key("date_id")), reload, f"{target}/fct_characters")
    items = dim_items_from(stage_price_lines(spark, root))
    replace_days(fct_inventory_from(docs, items).withColumn("date", date_from_key("date_id")), reload, f"{target}/fct_inventory")
    recorded = loaded.join(reload.select("file_name"), "file_name", "left_anti").unionByName(
        reload.select("file_name", F.col("new_landed_at").alias("loaded_at")))
    materialize(recorded).write.mode("overwrite").parquet(f"{target}/_loaded")
    return reload.select("league", "date", "old_landed_at", "new_landed_at")


def replay_corrected_days(spark: SparkSession, root: str) -> DataFrame:
    """Replay corrected days into a fresh folder, starting from each file's first good landing."""
    return replay_days(spark, root, new_run_dir(spark, "replay"))


# DuckDB reference SQL for the loads, built on the star schema's reference SQL.
BACKFILL_MISSING_DAYS_SQL = "WITH " + FCT_CHARACTERS_CTE + """
SELECT a.league, a.date, 'missing' AS reason, count(f.player_id) AS rows
FROM (SELECT DISTINCT league, date FROM accepted) a
LEFT JOIN fct f ON f.league = a.league AND f.date = a.date
GROUP BY a.league, a.date"""

REPLAY_CORRECTED_DAYS_SQL = "WITH " + LADDER_VERDICTS_SQL + """,
first_good AS (
    SELECT file_name, min(landed_at) AS loaded_at FROM checked WHERE reason = 'ok' AND date IS NOT NULL GROUP BY ALL
)
SELECT c.league, c.date, g.loaded_at AS old_landed_at, c.landed_at AS new_landed_at
FROM checked c LEFT JOIN first_good g USING (file_name)
WHERE c.is_current AND c.reason = 'ok' AND c.date IS NOT NULL AND (g.loaded_at IS NULL OR c.landed_at > g.loaded_at)"""

BUILD_STAR_SCHEMA_SQL = "WITH " + FCT_CHARACTERS_CTE + "," + ITEM_DIMENSION_SQL + "," + INVENTORY_USES_CTE + """,
span AS (
    SELECT least(DATE '2023-01-01', min(date)) AS first_day, greatest(DATE '2024-12-30', max(date)) AS last_day
    FROM accepted
)
SELECT 'dim_characters' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT character_id, character_name,
       account_name FROM roster)) AS row_count
UNION ALL SELECT 'dim_items', (SELECT count(*) FROM dim_items)
UNION ALL SELECT 'dim_date', (SELECT date_diff('day', first_day, last_day) + 1 FROM span)
UNION ALL SELECT 'fct_characters', (SELECT count(*) FROM fct)
UNION ALL SELECT 'fct_global_prices', (SELECT count(*) FROM price_current
    WHERE feed IN ('unique_weapon', 'unique_armour', 'unique_accessory', 'unique_flask', 'unique_jewel'))
UNION ALL SELECT 'fct_inventory', (SELECT count(*) FROM inventory_uses u JOIN dim_items d ON d.item_name = u.item_name)"""

AUDIT_STAR_SCHEMA_SQL = "WITH " + FCT_CHARACTERS_CTE + "," + ITEM_DIMENSION_SQL + "," + INVENTORY_USES_CTE + """,
characters AS (SELECT DISTINCT character_id, character_name, account_name FROM roster),
inventory AS (SELECT u.character_id, d.item_id FROM inventory_uses u JOIN dim_items d ON d.item_name = u.item_name),
prices AS (
    SELECT md5(coalesce(name, '')) AS item_id, chaosValue FROM price_current
    WHERE feed IN ('unique_weapon', 'unique_armour', 'unique_accessory', 'unique_flask', 'unique_jewel')
)
SELECT 'dim_characters' AS table_name, 'repeated_key' AS check_name, count(*) AS row_count,
       count(*) - count(DISTINCT character_id) AS failing_rows FROM characters
UNION ALL SELECT 'dim_items', 'repeated_key', count(*), count(*) - count(DISTINCT item_id) FROM dim_items
UNION ALL SELECT 'fct_characters', 'repeated_key', count(*), count(*) - count(DISTINCT (league, date_id, character_id)) FROM fct
UNION ALL SELECT 'fct_characters', 'missing_character', count(*),
    count(*) FILTER (WHERE character_id NOT IN (SELECT character_id FROM characters)) FROM fct
UNION ALL SELECT 'fct_inventory', 'missing_character', count(*),
    count(*) FILTER (WHERE character_id NOT IN (SELECT character_id FROM characters)) FROM inventory
UNION ALL SELECT 'fct_inventory', 'missing_item', count(*),
    count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM dim_items)) FROM inventory
UNION ALL SELECT 'fct_global_prices', 'missing_item', count(*),
    count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM dim_items)) FROM prices
UNION ALL SELECT 'fct_global_prices', 'missing_price', count(*), count(*) FILTER (WHERE chaosValue IS NULL) FROM prices"""
