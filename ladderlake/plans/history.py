"""How characters change and how long they stay: dated versions and survival on the leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderlake.functions import date_from_key
from ladderlake.operators.joins import materialize
from ladderlake.operators.ranking import top_one
from ladderlake.plans.loads import changed_days, clear_days, path_exists, write_days
from ladderlake.plans.marts import LADDER_STINTS_SQL, ladder_stints
from ladderlake.plans.staging import ROSTER_SQL, documents
from ladderlake.plans.star import FCT_CHARACTERS_CTE, characters_with_class_from, fct_characters_from_docs
from ladderlake.session import new_run_dir
from ladderlake.sources.landed import accepted_documents, read_ladder_files

HISTORY = ("league string, character_id string, valid_from date, valid_to date, class string, main_dps_skill string, "
           "days array<date>")


def character_versions(states: DataFrame) -> DataFrame:
    """Join days with the same state to versions, with the days on which the character was present.

    ``states``: ``league, character_id, date, class, main_dps_skill``, one row per day. Absence
    neither ends nor splits a version; nulls are values. A version is valid until the next begins.
    """
    by_date = Window.partitionBy("league", "character_id").orderBy("date")
    state = F.struct("class", "main_dps_skill")
    marked = states.withColumn("_starts", (~state.eqNullSafe(F.lag(state).over(by_date))).cast("int"))
    versions = marked.withColumn("_version", F.sum("_starts").over(by_date)).groupBy("league", "character_id", "_version").agg(
        F.min("date").alias("valid_from"), F.first("class").alias("class"), F.first("main_dps_skill").alias("main_dps_skill"),
        F.array_sort(F.collect_list("date")).alias("days"))
    following = F.lead("valid_from").over(Window.partitionBy("league", "character_id").orderBy("valid_from"))
    return versions.select("league", "character_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), "class", "main_dps_skill", "days")


def merge_days(states: DataFrame, days: DataFrame, path: str) -> DataFrame:
    """Bring the ``states`` of new, late or corrected ``days`` (``league, date``) into the history stored at ``path``.

    Versions keep the days they stand for, so a late day can split one and a corrected day can
    join two, without another look at the documents. Only leagues with such days are written again.
    """
    spark, leagues = days.sparkSession, days.select("league").distinct()
    if path_exists(spark, path):
        stored = spark.read.schema(HISTORY).parquet(path).join(leagues, "league", "left_semi")
        kept = stored.withColumn("date", F.explode("days")).join(days, ["league", "date"], "left_anti")
        states = states.unionByName(kept.select(states.columns))
    versions = materialize(character_versions(states))
    write_days(versions, path, ["league"])
    empty = leagues.join(versions, "league", "left_anti").collect()
    clear_days(spark, path, versions.schema, ["league"], [tuple(r) for r in empty])
    return spark.read.schema(HISTORY).parquet(path)


def load_character_history(ladder: DataFrame, out: str) -> DataFrame:
    """Bring the history in ``out`` up to date with the landed documents; only changed days are decoded."""
    current = materialize(accepted_documents(ladder).select("league", "date", "file_name", "landed_at"))
    days = changed_days(current, f"{out}/_loaded")
    docs = accepted_documents(ladder.join(days, ["league", "date"], "left_semi"))
    daily = top_one(fct_characters_from_docs(docs), ["league", "date_id", "character_id"], [F.col("player_id")])
    states = daily.select("league", "character_id", date_from_key("date_id").alias("date"), "class", "main_dps_skill")
    history = merge_days(states, days, f"{out}/character_history")
    current.write.mode("overwrite").parquet(f"{out}/_loaded")
    return history


def character_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Dated versions of each character's class and main damage skill."""
    return load_character_history(read_ladder_files(spark, root), out or new_run_dir(spark, "history")).drop("days")


def as_of(facts: DataFrame, history: DataFrame, date: str = "date") -> DataFrame:
    """Add ``class`` and ``main_dps_skill`` as they were on each fact's day; null before a character's first day.

    A character has few versions, so the join by character keeps each range comparison small.
    """
    versions = history.select("league", "character_id", "valid_from", "valid_to", "class", "main_dps_skill").alias("v")
    valid = (F.col(f"f.{date}") >= F.col("v.valid_from")) & (F.col("v.valid_to").isNull() | (F.col(f"f.{date}") <= F.col("v.valid_to")))
    same = (F.col("f.league") == F.col("v.league")) & (F.col("f.character_id") == F.col("v.character_id"))
    return facts.alias("f").join(versions, same & valid, "left").select("f.*", "v.class", "v.main_dps_skill")


def ladder_survival(spark: SparkSession, root: str) -> DataFrame:
    """Kaplan-Meier estimate of how many snapshot days characters stay on their leaderboard, by class.

    A stint that lasts to the league's latest day hasn't ended: it counts as at risk up to its
    length and never as ended.
    """
    docs = documents(spark, root)
    latest = docs.groupBy("league").agg(F.max("date").alias("latest"))
    classes = top_one(characters_with_class_from(docs), ["league", "date", "character_id"], [F.col("player_id")]).select(
        "league", F.col("date").alias("stint_start"), "character_id", "class")
    stints = ladder_stints(spark, root).join(classes, ["league", "stint_start", "character_id"], "left").join(latest, "league")
    lengths = stints.groupBy("league", "class", "days").agg(F.count("*").alias("stints"), F.count_if(F.col("stint_end") < F.col("latest")).alias("ended"))
    by_length = Window.partitionBy("league", "class").orderBy("days")
    longer, shorter = by_length.rowsBetween(0, Window.unboundedFollowing), by_length.rowsBetween(Window.unboundedPreceding, 0)
    return lengths.withColumn("at_risk", F.sum("stints").over(longer)).select(
        "league", "class", "days", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter).alias("survival"))


CHARACTER_HISTORY_SQL = "WITH " + FCT_CHARACTERS_CTE + """,
states AS (
    SELECT league, date, character_id, class, main_dps_skill FROM fct
    QUALIFY row_number() OVER (PARTITION BY league, date, character_id ORDER BY player_id) = 1
),
changes AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY league, character_id ORDER BY date)
    QUALIFY lag(date) OVER w IS NULL OR class IS DISTINCT FROM lag(class) OVER w OR main_dps_skill IS DISTINCT FROM lag(main_dps_skill) OVER w
)
SELECT league, character_id, date AS valid_from, lead(date) OVER (PARTITION BY league, character_id ORDER BY date) - 1 AS valid_to,
       class, main_dps_skill
FROM changes"""

LADDER_SURVIVAL_SQL = "WITH stints AS (" + LADDER_STINTS_SQL + ")," + ROSTER_SQL + """,
classed AS (
    SELECT s.*, r.class, s.stint_end < (SELECT max(date) FROM accepted a WHERE a.league = s.league) AS ended
    FROM stints s LEFT JOIN (SELECT * FROM roster QUALIFY row_number() OVER (PARTITION BY league, date, character_id ORDER BY player_id) = 1) r
      ON r.league = s.league AND r.date = s.stint_start AND r.character_id = s.character_id
),
lengths AS (SELECT league, class, days, count(*) AS stints, count(*) FILTER (WHERE ended) AS ended FROM classed GROUP BY ALL),
risks AS (SELECT *, sum(stints) OVER (PARTITION BY league, class ORDER BY days DESC) AS at_risk FROM lengths)
SELECT league, class, days, at_risk::BIGINT AS at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY league, class ORDER BY days) AS survival
FROM risks"""
