"""The star schema: three dimensions and three facts, plus the intermediates they share.

Builders take DataFrames and return DataFrames; :func:`build_star_schema` runs them in dependency
order and publishes every table, storing the intermediates that several models reuse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake import schemas as S
from ladderlake.functions import date_key, surrogate_key, weekday_from_sunday
from ladderlake.operators.ranking import top_one
from ladderlake.plans.staging import (
    DOC,
    ROSTER_SQL,
    SKILL_DPS_CTE,
    documents,
    resolved_use_rows,
    roster_rows,
    skill_damage_rows,
    stage_price_lines,
    use_rows_cte,
)
from ladderlake.sources.landed import CURRENT_PRICE_LINES_SQL, LADDER_VERDICTS_SQL

# Main skill order: greatest damage first, unknown damage above every number, then skill name.
def main_skill_order() -> list:
    return [F.col("dps").desc_nulls_first(), F.col("main_dps_skill").asc_nulls_last()]


# ---------------------------------------------------------------- characters


def characters_with_class_from(docs: DataFrame) -> DataFrame:
    """Roster rows of ``docs`` with the class decoded in-document."""
    rows = roster_rows(docs, with_class=True)
    return rows.select(*DOC, "player_id", "character_id", "class", "level", "life", "energy_shield", "delve_depth")


def characters_with_class(spark: SparkSession, root: str) -> DataFrame:
    """Daily roster with each class code decoded through the same document's class dictionary."""
    return characters_with_class_from(documents(spark, root))


def main_skill_by_day_from(docs: DataFrame) -> DataFrame:
    """Highest-damage skill per (league, date, player position), with the character resolved.

    The ranking is keyed by the document, whose rows are already partitioned by (league, date),
    so no exchange is added.
    """
    rows = skill_damage_rows(docs, with_identity=True).withColumnRenamed("name", "main_dps_skill")
    best = top_one(rows, ["league", "date", "player_id"], main_skill_order())
    return best.select(*DOC, "player_id", "character_name", "account_name", "character_id", "main_dps_skill", "dps")


def main_skill_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Each character's highest-damage skill per day (full build)."""
    return main_skill_by_day_from(documents(spark, root))


def dim_characters_from(roster: DataFrame) -> DataFrame:
    """Distinct (character_id, name, account) of roster rows."""
    return roster.select("character_id", "character_name", "account_name").distinct()


def dim_characters(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct (name, account) character seen; a rename makes a new character."""
    return dim_characters_from(roster_rows(documents(spark, root)))


def fct_characters_from(characters: DataFrame, main_skills: DataFrame) -> DataFrame:
    """Roster with class and vitals, plus the main skill of the same day and character key.

    When several positions share a character key that day, the best of their main skills wins.
    Both inputs descend from documents partitioned by (league, date), so the ranking and the
    left join reuse that partitioning.
    """
    per_character = top_one(main_skills, ["league", "date", "character_id"], main_skill_order()).select(
        *DOC, "character_id", "main_dps_skill", "dps"
    )
    joined = characters.join(per_character, [*DOC, "character_id"], "left")
    return joined.select(
        "league", date_key("date").alias("date_id"), "player_id", "character_id", "class", "level", "life",
        "energy_shield", "delve_depth", "main_dps_skill", "dps",
    )


def fct_characters_from_docs(docs: DataFrame) -> DataFrame:
    """The character fact of accepted documents ``docs``."""
    return fct_characters_from(characters_with_class_from(docs), main_skill_by_day_from(docs))


def fct_characters(spark: SparkSession, root: str) -> DataFrame:
    """Daily character fact: class, vitals, delve depth and main damage skill."""
    return fct_characters_from_docs(documents(spark, root))


# ---------------------------------------------------------------- items and prices


def item_slot(source_table, itemtype):
    """Slot of an item line: fixed for the flask, jewel and weapon feeds, else the item type."""
    expr = None
    for feed, slot in S.FEED_SLOTS.items():
        expr = (F.when(source_table == feed, F.lit(slot)) if expr is None
                else expr.when(source_table == feed, F.lit(slot)))
    return expr.otherwise(itemtype)


def item_links(itemtype, name, links):
    """Normalised link count: linkable types give links or 0, the always-six item gives 6, else null."""
    return (
        F.when(itemtype.isin(S.LINKABLE_TYPES), F.coalesce(links, F.lit(0).cast("bigint")))
        .when(name == S.ALWAYS_SIX_LINKED, F.lit(6).cast("bigint"))
    )


def dim_items_from(staged: DataFrame) -> DataFrame:
    """One row per (item name, slot) with the independent maximum of each attribute."""
    lines = staged.where(~F.col("source_table").isin(S.UNPRICED_IN_DIMENSION)).select(
        "name", item_slot(F.col("source_table"), F.col("itemtype")).alias("slot"),
        "levelrequired", "basetype", "flavourtext",
    )
    grouped = lines.groupBy("name", "slot").agg(
        F.max("levelrequired").alias("level_required"),
        F.max("basetype").alias("base_type"),
        F.max("flavourtext").alias("flavour_text"),
    )
    return grouped.select(
        surrogate_key(F.col("name")).alias("item_id"), F.col("name").alias("item_name"),
        "level_required", "base_type", "slot", "flavour_text",
    )


def item_keys_from(staged: DataFrame) -> DataFrame:
    """``item_name, slot, item_id`` of the item dimension without its attribute maxima.

    Same rows and keys as :func:`dim_items_from`, for joins that only need the keys.
    """
    lines = staged.where(~F.col("source_table").isin(S.UNPRICED_IN_DIMENSION))
    keys = lines.select(F.col("name").alias("item_name"),
                        item_slot(F.col("source_table"), F.col("itemtype")).alias("slot")).distinct()
    return keys.withColumn("item_id", surrogate_key(F.col("item_name")))


def dim_items(spark: SparkSession, root: str) -> DataFrame:
    """Item dimension over all days and variants of the priced unique feeds."""
    return dim_items_from(stage_price_lines(spark, root))


def fct_global_prices_from(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Daily price fact of the unique feeds; a narrow projection, no shuffle.

    ``keep`` names extra staged columns to carry along (a stream keeps the landing identity).
    """
    lines = staged.where(~F.col("source_table").isin(S.UNPRICED_IN_DIMENSION))
    return lines.select(
        "league", date_key("date").alias("date_id"), surrogate_key(F.col("name")).alias("item_id"),
        item_links(F.col("itemtype"), F.col("name"), F.col("links")).alias("links"),
        "variant", "chaosvalue", "exaltedvalue", "divinevalue", "count", "listingcount", *keep,
    )


def fct_global_prices(spark: SparkSession, root: str) -> DataFrame:
    """Daily price fact with normalised links and hashed item keys."""
    return fct_global_prices_from(stage_price_lines(spark, root))


def item_uses_from(docs: DataFrame) -> DataFrame:
    """``league, date, item_name, character_id``: unique items worn, priced or not.

    Positions and item keys are resolved inside each document.
    """
    return resolved_use_rows(docs, "uniqueItemUse", "uniqueItems", {"item_name": "name"}).select(*DOC, "item_name", "character_id")


def fct_inventory_from(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Which character held which priced unique item each day."""
    return priced_uses(item_uses_from(docs), items)


def priced_uses(uses: DataFrame, items: DataFrame) -> DataFrame:
    """The uses whose item the dimension has, by exact name. A name priced in two slots fans out."""
    dim = items.select("item_name", "item_id").where(F.col("item_name").isNotNull())
    joined = uses.join(dim, "item_name")
    return joined.select("league", date_key("date").alias("date_id"), "item_id", "character_id")


def fct_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Inventory fact (full build): character, priced unique item and day."""
    return fct_inventory_from(documents(spark, root), item_keys_from(stage_price_lines(spark, root)))


# ---------------------------------------------------------------- calendar


CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_DAYS = 730


def calendar_span(lo: dt.date | None, hi: dt.date | None) -> tuple[dt.date, int]:
    """The standard calendar (730 days from 2023-01-01), widened to cover ``lo`` through ``hi``."""
    start, end = CALENDAR_START, CALENDAR_START + dt.timedelta(days=CALENDAR_DAYS - 1)
    if lo is not None and lo < start:
        start = lo
    if hi is not None and hi > end:
        end = hi
    return start, (end - start).days + 1


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension covering the standard span and every accepted leaderboard day."""
    span = documents(spark, root).agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    start, days = calendar_span(span["lo"], span["hi"])
    return dim_date_from(spark, start, days)


def dim_date_from(spark: SparkSession, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """Calendar of ``days`` days from ``start``: key, weekday (Sunday = 0), ISO week, weekend flag."""
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("date")).select(
        date_key("date").alias("date_id"), "date",
        weekday_from_sunday("date").alias("day_of_week"), F.dayofmonth("date").alias("day_of_month"),
        F.weekofyear("date").alias("week_of_year"), F.month("date").alias("month"), F.year("date").alias("year"),
        weekday_from_sunday("date").isin(0, 6).alias("weekend_flag"),
    )


# DuckDB reference SQL for the star schema, built on the decoders' reference SQL.
CHARACTERS_WITH_CLASS_SQL = "WITH " + ROSTER_SQL + """
SELECT league, date, player_id, character_id, class, level, life, energy_shield, delve_depth FROM roster"""

MAIN_SKILL_SQL = ROSTER_SQL + "," + SKILL_DPS_CTE + """,
main_skill AS (
    SELECT s.league, s.date, s.player_id, r.character_name, r.account_name,
           md5(coalesce(r.character_name, '') || '-' || coalesce(r.account_name, '')) AS character_id,
           s.name AS main_dps_skill, s.dps
    FROM skill_dps s LEFT JOIN roster r ON r.league = s.league AND r.date = s.date AND r.player_id = s.player_id
    QUALIFY row_number() OVER (PARTITION BY s.league, s.date, s.player_id
                               ORDER BY s.dps DESC NULLS FIRST, s.name ASC NULLS LAST) = 1
)"""

MAIN_SKILL_BY_DAY_SQL = "WITH " + MAIN_SKILL_SQL + """
SELECT league, date, player_id, character_name, account_name, character_id, main_dps_skill, dps FROM main_skill"""

FCT_CHARACTERS_CTE = MAIN_SKILL_SQL + """,
best AS (
    SELECT league, date, character_id, main_dps_skill, dps FROM main_skill
    QUALIFY row_number() OVER (PARTITION BY league, date, character_id
                               ORDER BY dps DESC NULLS FIRST, main_dps_skill ASC NULLS LAST) = 1
),
fct AS (
    SELECT r.league, r.date, (year(r.date) * 10000 + month(r.date) * 100 + day(r.date))::INT AS date_id, r.player_id,
           r.character_id, r.class, r.level, r.life, r.energy_shield, r.delve_depth, b.main_dps_skill, b.dps
    FROM roster r LEFT JOIN best b ON b.league = r.league AND b.date = r.date AND b.character_id = r.character_id
)"""

FCT_CHARACTERS_SQL = "WITH " + FCT_CHARACTERS_CTE + """
SELECT league, date_id, player_id, character_id, class, level, life, energy_shield, delve_depth, main_dps_skill, dps
FROM fct"""

DIM_CHARACTERS_SQL = "WITH " + ROSTER_SQL + """
SELECT DISTINCT character_id, character_name, account_name FROM roster"""

ITEM_DIMENSION_SQL = CURRENT_PRICE_LINES_SQL + """,
dim_items AS (
    SELECT md5(coalesce(name, '')) AS item_id, name AS item_name, max(levelRequired) AS level_required,
           max(baseType) AS base_type, slot, max(flavourText) AS flavour_text
    FROM (SELECT *, CASE feed WHEN 'unique_flask' THEN 'Flask' WHEN 'unique_jewel' THEN 'Jewel'
                              WHEN 'unique_weapon' THEN 'Weapon' ELSE itemType END AS slot
          FROM price_current
          WHERE feed IN ('unique_weapon', 'unique_armour', 'unique_accessory', 'unique_flask', 'unique_jewel'))
    GROUP BY name, slot
)"""

DIM_ITEMS_SQL = "WITH " + ITEM_DIMENSION_SQL + """
SELECT * FROM dim_items"""

FCT_GLOBAL_PRICES_SQL = "WITH " + CURRENT_PRICE_LINES_SQL + """
SELECT league, (year(date) * 10000 + month(date) * 100 + day(date))::INT AS date_id, md5(coalesce(name, '')) AS item_id,
       CASE WHEN itemType IN ('Body Armour', 'Two Handed Sword', 'Two Handed Axe', 'Bow', 'Two Handed Mace', 'Staff')
                 THEN coalesce(links, 0)
            WHEN name = 'Oni-Goroshi' THEN 6 END AS links,
       variant, round(chaosValue)::DECIMAL(38,0) AS chaosvalue, round(exaltedValue)::DECIMAL(38,0) AS exaltedvalue,
       round(divineValue)::DECIMAL(38,0) AS divinevalue, count, listingCount AS listingcount
FROM price_current
WHERE feed IN ('unique_weapon', 'unique_armour', 'unique_accessory', 'unique_flask', 'unique_jewel')"""

INVENTORY_USES_CTE = use_rows_cte("uniqueItemUse") + """,
item_dictionary AS (
    SELECT league, date, (i - 1) AS index, d[i].name AS name
    FROM (SELECT league, date, d, unnest(generate_series(1, len(d))) AS i
          FROM (SELECT league, date, json_transform(body, '{"uniqueItems": [{"name": "VARCHAR"}]}').uniqueItems AS d
                FROM accepted))
),
inventory_uses AS (
    SELECT u.league, u.date, r.character_id, i.name AS item_name
    FROM uses u
    JOIN roster r ON r.league = u.league AND r.date = u.date AND r.player_id = u.player_id
    JOIN item_dictionary i ON i.league = u.league AND i.date = u.date AND i.index = u.key
)"""
HOLDINGS_SQL = ROSTER_SQL + "," + INVENTORY_USES_CTE

FCT_INVENTORY_SQL = "WITH " + HOLDINGS_SQL + "," + ITEM_DIMENSION_SQL + """
SELECT u.league, (year(u.date) * 10000 + month(u.date) * 100 + day(u.date))::INT AS date_id, d.item_id, u.character_id
FROM inventory_uses u JOIN dim_items d ON d.item_name = u.item_name"""

DIM_DATE_SQL = "WITH " + LADDER_VERDICTS_SQL + """,
span AS (
    SELECT least(DATE '2023-01-01', min(date)) AS first_day, greatest(DATE '2024-12-30', max(date)) AS last_day FROM accepted
),
days AS (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date FROM span)
SELECT (year(date) * 10000 + month(date) * 100 + day(date))::INT AS date_id, date, dayofweek(date)::INT AS day_of_week,
       day(date)::INT AS day_of_month, weekofyear(date)::INT AS week_of_year, month(date)::INT AS month,
       year(date)::INT AS year, dayofweek(date) IN (0, 6) AS weekend_flag
FROM days"""
