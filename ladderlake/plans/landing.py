"""Landing jobs: pick current landings, validate, split and land the three sources.

The functions named like the published datasets return DataFrames; the ``write_*`` jobs also
land them on storage with dynamic partition overwrite, so a rerun replaces exactly the partitions
it writes and never appends, and return the rows as landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderlake import schemas as S
from ladderlake.functions import file_date, parent_folder
from ladderlake.operators.joins import materialize, read_partitions, store, write_partitions
from ladderlake.session import new_run_dir
from ladderlake.sources.files import enveloped_lines, parsed_lines
from ladderlake.sources.landed import (
    CURRENT_CURRENCY_LINES_SQL,
    CURRENT_PRICE_LINES_SQL,
    LADDER_VERDICTS_SQL,
    accepted_documents,
    current_lines,
    read_currency_lines,
    read_ladder_files,
    read_price_lines,
    validate_landings,
)


def validate_ladder_files(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct landing of a leaderboard file with the first validation check it fails."""
    report = validate_landings(read_ladder_files(spark, root))
    return report.select("file_name", "landed_at", "league", "date", "copies", "is_current", "reason")


def land_ladder_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per dated leaderboard file: its current landing and whether it is accepted."""
    return _landing_status(validate_landings(read_ladder_files(spark, root)))


def _landing_status(report: DataFrame) -> DataFrame:
    return report.where(F.col("is_current") & F.col("date").isNotNull()).select(
        "file_name", "league", "date", "landed_at",
        F.when(F.col("reason") == "ok", "accepted").otherwise("rejected").alias("status"),
    )


def write_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the validation report in ``out/validation`` and failing landings in ``out/quarantine``.

    Returns the stored report. Quarantined landings keep their body and get the ``reason``. Without
    ``out`` a fresh folder of the shared work folder is used, as in all jobs here that write.
    """
    out = out or new_run_dir(spark, "landing")
    report = store(validate_ladder_files(spark, root), f"{out}/validation")
    failing = report.where(F.col("reason") != "ok").select("file_name", "landed_at", "reason")
    store(read_ladder_files(spark, root).join(failing, ["file_name", "landed_at"]).dropDuplicates(["file_name", "landed_at"]),
          f"{out}/quarantine")
    return report


def write_ladder_landing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land accepted documents in ``out/documents`` by league and date; quarantine the rest.

    Returns a row per dated file, as :func:`land_ladder_files` does, from the stored report.
    """
    out = out or new_run_dir(spark, "landing")
    write_partitions(accepted_documents(read_ladder_files(spark, root)), f"{out}/documents", "league", "date")
    return _landing_status(write_validation(spark, root, out))


def split_ladder_sections(spark: SparkSession, root: str) -> DataFrame:
    """Split each accepted document into its 13 sections as JSON text, one row per section.

    One parse per document: the body is read as a map from top-level key to the raw JSON text of
    its value, so every section keeps its values exactly as landed.
    """
    docs = accepted_documents(read_ladder_files(spark, root))
    raw = docs.select("league", "date", "body", F.from_json("body", "map<string,string>").alias("m"))

    def text(key: str):
        # The map holds strings without their quotes; where a value may be one, it is read again with them.
        quoted = F.get_json_object(F.concat(F.lit("["), F.col("body"), F.lit("]")), f"$[*].{key}")
        value = F.when(F.col("body").rlike(rf'"{key}"\s*:\s*"'), quoted).otherwise(F.col("m").getItem(key))
        return F.coalesce(value, F.lit("null"))

    roster = F.concat(
        F.lit("{"),
        F.concat_ws(",", *[F.concat(F.lit(f'"{k}":'), text(k)) for k in S.ROSTER_KEYS]),
        F.lit("}"),
    )
    sections = F.array(
        F.struct(F.lit(S.ROSTER_SECTION).alias("section"), roster.alias("json")),
        *[F.struct(F.lit(k.lower()).alias("section"), text(k).alias("json")) for k in S.SECTION_KEYS],
    )
    return raw.select("league", "date", F.inline(sections))


def write_ladder_sections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land each section under its own folder, by league and date; a rerun replaces those days.

    A line of a landed file is the section's JSON value itself, so one parse gives the object or
    array. Returns the sections as landed: ``league, date, section, json``.
    """
    out = out or new_run_dir(spark, "sections")
    write_partitions(split_ladder_sections(spark, root), out, "section", "league", "date", kind="text")
    return read_sections(spark, out)


def read_sections(spark: SparkSession, path: str) -> DataFrame:
    """Sections landed by :func:`write_ladder_sections`: ``league, date, section, json``."""
    sections = read_partitions(spark, "json string, section string, league string, date date", path, "section", "league", "date", kind="text")
    return sections.select("league", "date", "section", "json")


def landed_section_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land all sections, read them back and tell each one's ``kind`` and number of ``members``.

    ``kind`` is ``object``, ``array``, ``null`` or ``other``; the last two have no members.
    """
    first = F.substring("json", 1, 1)
    kind = F.when(first == "{", "object").when(first == "[", "array").when(F.col("json") == "null", "null").otherwise("other")
    members = F.when(first == "{", F.size(F.json_object_keys("json"))).when(first == "[", F.json_array_length("json"))
    return write_ladder_sections(spark, root, out).select("league", "date", "section", kind.alias("kind"), members.cast("long").alias("members"))


def land_price_feeds(spark: SparkSession, root: str, feeds: tuple[str, ...] = ()) -> DataFrame:
    """Item price feeds: the current landing of each dated file, one typed row per line.

    All feeds unless ``feeds`` names some; others are then left out before any shuffle.
    """
    lines = read_price_lines(spark, root)
    return price_rows(current_lines(lines.where(F.col("feed").isin(*feeds)) if feeds else lines))


def price_rows(lines: DataFrame) -> DataFrame:
    """Price lines under the names they are landed with."""
    return lines.select("feed", "league", "date", "line_no", *[F.col(name).alias(name.lower()) for name, _ in S.PRICE_FIELDS])


def write_price_feeds(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land price lines by feed, league and date, replacing these partitions; returns the landed rows."""
    return store(land_price_feeds(spark, root), out or new_run_dir(spark, "prices"), "feed", "league", "date")


def land_currency_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Currency and fragment feeds: current landing of each dated file, one flat row per line."""
    return currency_rows(current_lines(read_currency_lines(spark, root)))


def currency_rows(lines: DataFrame) -> DataFrame:
    """Currency lines, flat and under the names they are landed with."""
    return lines.select(
        "feed", "league", "date", "line_no",
        F.col("currencyTypeName").alias("currency_type_name"),
        F.col("currencyId").alias("currency_id"),
        F.col("chaosEquivalent").alias("chaos_equivalent"),
        F.col("receive.value").alias("receive_value"),
        F.col("receive.listingCount").alias("receive_listing_count"),
        F.col("pay.value").alias("pay_value"),
        F.col("pay.listingCount").alias("pay_listing_count"),
    )


def write_currency_feeds(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land currency lines by feed, league and date, replacing these partitions; returns the landed rows."""
    return store(land_currency_feeds(spark, root), out or new_run_dir(spark, "currency"), "feed", "league", "date")


def land_economy_files(files: DataFrame, out: str | None = None) -> DataFrame:
    """Land the lines of raw price files of all feeds; quarantine malformed files.

    ``files`` has ``file_name, league, landed_at, body``, as ``read_economy_files`` gives them. A
    file is judged by its newest landing, even if that one is malformed; files without a date are
    left out. Lines go to ``out/prices`` and ``out/currency`` by feed, league and date, rejected
    files with their ``reason`` to ``out/quarantine``. Returns the report stored in
    ``out/report``: a row per file with its ``status`` and ``line_count`` (null when rejected).
    """
    out = out or new_run_dir(files.sparkSession, "economy")
    dated = files.withColumns({"date": file_date("file_name"), "feed": parent_folder("file_name")}).where("date is not null")
    newest = dated.groupBy("file_name").agg(F.max_by(F.struct("league", "date", "feed", "landed_at", "body"), "landed_at").alias("f"))
    checked = materialize(newest.select("file_name", "f.*").withColumn("lines", enveloped_lines(F.col("body"))))
    good, is_currency = checked.where("lines is not null"), F.col("feed").isin(S.CURRENCY_FEEDS)
    write_partitions(price_rows(parsed_lines(good.where(~is_currency), S.PRICE_FIELDS)), f"{out}/prices", "feed", "league", "date")
    write_partitions(currency_rows(parsed_lines(good.where(is_currency), S.CURRENCY_FIELDS)), f"{out}/currency", "feed", "league", "date")
    store(checked.where("lines is null").drop("lines").withColumn("reason", F.lit("not one JSON object with an array of lines")),
          f"{out}/quarantine")
    return store(checked.select(
        F.when(is_currency, "currency_lines").otherwise("price_lines").alias("source"), "file_name", "feed", "league", "date",
        F.when(F.col("lines").isNull(), "rejected").otherwise("accepted").alias("status"),
        F.json_array_length("lines").cast("long").alias("line_count")), f"{out}/report")


def _landings(df: DataFrame, source: str, feed=None) -> DataFrame:
    """Distinct dated landings ``(file_name, landed_at)`` of one table, narrow columns only."""
    cols = [F.lit(source).alias("source"), "file_name", "landed_at", "league", "date"]
    if feed is not None:
        cols.append(feed.alias("feed"))
    return df.where(F.col("date").isNotNull()).select(*cols).dropDuplicates(["file_name", "landed_at"])


def all_landings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct dated landings of all three landed tables, with their feed."""
    return (
        _landings(read_ladder_files(spark, root), "ladder_files", F.lit("build"))
        .unionByName(_landings(read_price_lines(spark, root), "price_lines", F.col("feed")))
        .unionByName(_landings(read_currency_lines(spark, root), "currency_lines", F.col("feed")))
    )


def late_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Landings written on a later UTC day than the snapshot day they carry."""
    landings = all_landings(spark, root)
    latest = F.max("landed_at").over(Window.partitionBy("source", "file_name"))
    days_late = F.floor(F.unix_seconds("landed_at") / 86_400) - F.unix_date("date")
    return (
        landings.withColumn("is_current", F.col("landed_at") == latest)
        .withColumn("days_late", days_late.cast("int"))
        .where(F.col("days_late") >= 1)
        .select("source", "file_name", "landed_at", "league", "date", "days_late", "is_current")
    )


def snapshot_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days within a league's observed span on which a feed it carries has no landed file.

    The expected days of each (league, feed) are generated by exploding the league's date span
    on that pair's row, then the observed days are removed with an anti-join.
    """
    observed = all_landings(spark, root).select("league", "feed", "date").distinct()
    per_feed = observed.groupBy("league", "feed").agg(F.count(F.lit(1)).alias("_days"))
    span = observed.groupBy("league").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    expected = per_feed.join(span, "league").select(
        "league", "feed", F.explode(F.sequence("_first", "_last")).alias("date")
    )
    return expected.join(observed, ["league", "feed", "date"], "left_anti")


# DuckDB reference SQL for the landing reports, built on the shared CTEs of the landed sources.
VALIDATE_LADDER_FILES_SQL = "WITH " + LADDER_VERDICTS_SQL + """
SELECT file_name, landed_at, league, date, copies, is_current, reason FROM checked"""

LAND_LADDER_FILES_SQL = "WITH " + LADDER_VERDICTS_SQL + """
SELECT file_name, league, date, landed_at, CASE WHEN reason = 'ok' THEN 'accepted' ELSE 'rejected' END AS status
FROM checked WHERE is_current AND date IS NOT NULL"""

LAND_PRICE_FEEDS_SQL = "WITH " + CURRENT_PRICE_LINES_SQL + """
SELECT feed, league, date, line_no, id, name, levelRequired AS levelrequired, baseType AS basetype, links,
       itemClass AS itemclass, implicitModifiers AS implicitmodifiers, explicitModifiers AS explicitmodifiers,
       flavourText AS flavourtext, itemType AS itemtype, chaosValue AS chaosvalue, exaltedValue AS exaltedvalue,
       divineValue AS divinevalue, count, detailsId AS detailsid, listingCount AS listingcount, variant
FROM price_current"""

LAND_CURRENCY_FEEDS_SQL = "WITH " + CURRENT_CURRENCY_LINES_SQL + """
SELECT feed, league, date, line_no, currencyTypeName AS currency_type_name, currencyId AS currency_id,
       chaosEquivalent AS chaos_equivalent, receive.value AS receive_value,
       receive.listingCount AS receive_listing_count, pay.value AS pay_value, pay.listingCount AS pay_listing_count
FROM currency_current"""

LATE_LANDING_REPORT_SQL = r"""
WITH all_landings AS (
    SELECT 'ladder_files' AS source, file_name, landed_at, league FROM ladder_files
    UNION ALL SELECT 'price_lines', file_name, landed_at, league FROM price_lines
    UNION ALL SELECT 'currency_lines', file_name, landed_at, league FROM currency_lines
),
dated AS (
    SELECT DISTINCT source, file_name, landed_at, league,
           try_strptime(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})\.json$', 1), '%Y-%m-%d')::DATE AS date
    FROM all_landings
),
marked AS (
    SELECT *, landed_at = max(landed_at) OVER (PARTITION BY source, file_name) AS is_current,
           date_diff('day', date, (landed_at AT TIME ZONE 'UTC')::DATE)::INT AS days_late
    FROM dated WHERE date IS NOT NULL
)
SELECT source, file_name, landed_at, league, date, days_late, is_current FROM marked WHERE days_late >= 1"""

SNAPSHOT_COVERAGE_GAPS_SQL = r"""
WITH all_files AS (
    SELECT league, 'build' AS feed, file_name FROM ladder_files
    UNION ALL SELECT league, regexp_extract(file_name, '([^/]+)/[^/]+$', 1), file_name FROM price_lines
    UNION ALL SELECT league, regexp_extract(file_name, '([^/]+)/[^/]+$', 1), file_name FROM currency_lines
),
observed AS (
    SELECT DISTINCT league, feed,
           try_strptime(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})\.json$', 1), '%Y-%m-%d')::DATE AS date
    FROM all_files
),
dated AS (SELECT * FROM observed WHERE date IS NOT NULL),
span AS (SELECT league, min(date) AS first_date, max(date) AS last_date FROM dated GROUP BY league),
expected AS (
    SELECT f.league, f.feed, unnest(generate_series(s.first_date, s.last_date, INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT DISTINCT league, feed FROM dated) f JOIN span s USING (league)
)
SELECT league, feed, date FROM expected
EXCEPT SELECT league, feed, date FROM dated"""
