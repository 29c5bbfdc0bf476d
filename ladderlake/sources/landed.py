"""Landed tables: explicit-schema readers, current landings and document validation.

A landed file can be written more than once; the landing with the greatest ``landed_at`` is the
file's current landing and replaces the earlier ones. Identical rows are loader repeats and count
once. Every rule here is a narrow projection plus at most one shuffle keyed by the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderlake import schemas as S
from ladderlake.functions import file_date, parent_folder
from ladderlake.session import table_path


def read_ladder_files(spark: SparkSession, root: str) -> DataFrame:
    """``ladder_files`` under ``root``, with ``date`` taken from the file name (null if none)."""
    df = spark.read.schema(S.LADDER_FILES).parquet(table_path(root, "ladder_files"))
    return df.withColumn("date", file_date("file_name"))


def read_price_lines(spark: SparkSession, root: str) -> DataFrame:
    """``price_lines`` with its declared 17-field schema, plus ``date`` and ``feed`` from the name."""
    df = spark.read.schema(S.PRICE_LINES).parquet(table_path(root, "price_lines"))
    return df.withColumn("date", file_date("file_name")).withColumn("feed", parent_folder("file_name"))


def read_currency_lines(spark: SparkSession, root: str) -> DataFrame:
    """``currency_lines`` with an explicit schema, plus ``date`` and ``feed`` from the name."""
    df = spark.read.schema(S.CURRENCY_LINES).parquet(table_path(root, "currency_lines"))
    return df.withColumn("date", file_date("file_name")).withColumn("feed", parent_folder("file_name"))


def document_reason(keys: Column | str = "_keys", date: Column | str = "date") -> Column:
    """The first validation check a landed leaderboard document fails, or ``'ok'``.

    ``keys`` is the document's list of top-level keys (``json_object_keys``, null when the body is
    not one JSON object): ``no_date`` when the file name carries no date; ``bad_json`` when the
    body is not one JSON object; ``missing_key:K`` for the first absent required key (a key
    holding null is present).
    """
    keys = F.col(keys) if isinstance(keys, str) else keys
    date = F.col(date) if isinstance(date, str) else date
    required = F.array(*[F.lit(k) for k in S.DOCUMENT_KEYS])
    missing = F.get(F.array_except(required, keys), 0)
    return (
        F.when(date.isNull(), F.lit("no_date"))
        .when(keys.isNull(), F.lit("bad_json"))
        .when(missing.isNotNull(), F.concat(F.lit("missing_key:"), missing))
        .otherwise(F.lit("ok"))
    )


def with_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``. A body counts as JSON only if it is one value, with nothing after it."""
    one_value = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1
    return df.withColumn("_keys", F.when(one_value, F.json_object_keys("body"))).withColumn("reason", document_reason()).drop("_keys")


def validate_landings(ladder: DataFrame) -> DataFrame:
    """One row per distinct landing ``(file_name, landed_at)`` with its copies and verdict.

    The verdict is computed row by row before grouping, so bodies never cross the shuffle: only
    the narrow (file, landing, league, date, reason) rows are grouped.
    """
    checked = with_reason(ladder).select("file_name", "landed_at", "league", "date", "reason")
    landings = checked.groupBy("file_name", "landed_at").agg(
        F.first("league").alias("league"),
        F.first("date").alias("date"),
        F.count(F.lit(1)).alias("copies"),
        F.first("reason").alias("reason"),
    )
    latest = F.max("landed_at").over(Window.partitionBy("file_name"))
    return landings.withColumn("is_current", F.col("landed_at") == latest)


def accepted_documents(ladder: DataFrame, with_rejected: bool = False, tasks: int | None = None, by_month: bool = False) -> DataFrame:
    """The current landing of every dated leaderboard file, validated.

    Returns ``league, date, file_name, landed_at, body`` (plus ``reason`` when ``with_rejected``).
    The landings are hash-partitioned once by ``(league, date)``, the identity of a document;
    the pick of the current landing and every later per-document aggregation reuse that
    partitioning, so decoding a day adds no further shuffle of its rows. They are spread over
    ``tasks`` tasks, by default as many as Spark finds fit for their bodies. With ``by_month`` all
    documents of a league and month lie together.
    """
    # The league filter matches what joins on the document key infer, so every branch of a query
    # over these documents has the same subtree and Spark reuses the one shuffle of the bodies.
    dated = ladder.where(F.col("date").isNotNull() & F.col("league").isNotNull())
    if by_month:
        dated = dated.withColumn("_month", F.trunc("date", "MM"))
    dated = dated.repartition(*([tasks] if tasks else []), "league", "_month" if by_month else "date")
    newest_first = Window.partitionBy("league", *(["_month"] if by_month else []), "date", "file_name").orderBy(F.col("landed_at").desc())
    current = (
        dated.withColumn("_rank", F.row_number().over(newest_first))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
    current = with_reason(current)
    if with_rejected:
        return current.select("league", "date", "file_name", "landed_at", "body", "reason")
    return current.where(F.col("reason") == "ok").select("league", "date", "file_name", "landed_at", "body")


def current_lines(lines: DataFrame, by_month: bool = False) -> DataFrame:
    """Lines of each dated file's current landing, each ``(file, line_no)`` once.

    One shuffle and one sort keyed by the file: its newest landing comes first, and the loader's
    repeated rows follow each other. A later landing replaces all lines of an earlier one, even
    when it has fewer lines. With ``by_month`` all files of a league's folder and a month lie together.
    """
    # Both follow from the file's name, so they never part the lines of a file.
    near = {"_folder": F.substring_index("file_name", "/", 2), "_month": F.trunc("date", "MM")} if by_month else {}
    if by_month:
        lines = lines.withColumns(near).repartition(*near)
    in_file = Window.partitionBy(*near, "file_name").orderBy(F.col("landed_at").desc(), "line_no")
    this = F.struct("landed_at", "line_no")
    ranked = lines.where(F.col("date").isNotNull()).withColumns({
        "_newest": F.first("landed_at").over(in_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_repeated": F.coalesce(F.lag(this).over(in_file) == this, F.lit(False)),
    })
    return ranked.where((F.col("landed_at") == F.col("_newest")) & ~F.col("_repeated")).drop("_newest", "_repeated", *near)


def parse_sections(docs: DataFrame, keys: list[str], keep: list[str] | None = None) -> DataFrame:
    """Parse only ``keys`` out of each document body; other keys are skipped by the parser."""
    keep = keep if keep is not None else ["league", "date"]
    parsed = F.from_json("body", S.document_schema(keys)).alias("_doc")
    return docs.select(*keep, parsed).select(*keep, *[F.col(f"_doc.{k}").alias(k) for k in keys])


# DuckDB reference SQL (common table expressions) over the landed tables registered as views
# `ladder_files`, `price_lines` and `currency_lines`; the queries' own reference SQL builds on
# these. They decode with DuckDB's JSON functions and share no logic with the Spark jobs.
LADDER_VERDICTS_SQL = r"""
landings AS (
    SELECT file_name, landed_at, any_value(league) AS league, count(*) AS copies, any_value(body) AS body,
           try_strptime(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})\.json$', 1), '%Y-%m-%d')::DATE AS date
    FROM ladder_files GROUP BY file_name, landed_at
),
checked AS (
    SELECT *, landed_at = max(landed_at) OVER (PARTITION BY file_name) AS is_current,
           CASE WHEN date IS NULL THEN 'no_date'
                WHEN NOT json_valid(body) THEN 'bad_json'
                WHEN json_type(body) <> 'OBJECT' THEN 'bad_json'
                ELSE coalesce('missing_key:' || list_filter(
                    ['names', 'accounts', 'classes', 'levels', 'life', 'energyShield', 'delveSolo',
                     'classNames', 'uniqueItems', 'activeSkills', 'allSkills', 'keystones', 'masteries',
                     'uniqueItemUse', 'activeSkillUse', 'allSkillUse', 'keystoneUse', 'masteryUse',
                     'skillDetails'],
                    lambda k: NOT list_contains(json_keys(body), k))[1], 'ok')
           END AS reason
    FROM landings
),
accepted AS (
    SELECT league, date, file_name, landed_at, body FROM checked WHERE is_current AND reason = 'ok'
)"""

CURRENT_PRICE_LINES_SQL = r"""
price_dated AS (
    SELECT *, try_strptime(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})\.json$', 1), '%Y-%m-%d')::DATE AS date,
           regexp_extract(file_name, '([^/]+)/[^/]+$', 1) AS feed
    FROM price_lines
),
price_current AS (
    SELECT DISTINCT ON (file_name, line_no) * FROM price_dated
    WHERE date IS NOT NULL
    QUALIFY landed_at = max(landed_at) OVER (PARTITION BY file_name)
)"""

CURRENT_CURRENCY_LINES_SQL = r"""
currency_dated AS (
    SELECT *, try_strptime(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})\.json$', 1), '%Y-%m-%d')::DATE AS date,
           regexp_extract(file_name, '([^/]+)/[^/]+$', 1) AS feed
    FROM currency_lines
),
currency_current AS (
    SELECT DISTINCT ON (file_name, line_no) * FROM currency_dated
    WHERE date IS NOT NULL
    QUALIFY landed_at = max(landed_at) OVER (PARTITION BY file_name)
)"""
