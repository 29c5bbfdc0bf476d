"""Leaderboard analytics: popularity, class and build profiles, churn, stints and integrity.

Inputs are the staged rows of accepted documents. Rows of one document share a partition
(documents are hash-partitioned by league and date), so per-day aggregations run without a new
exchange; only cross-day questions (stints, progression, pairs) shuffle, and each of those
pre-aggregates per day before it does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderlake import schemas as S
from ladderlake.functions import date_key, flat_map, integer_key, prefix_sums
from ladderlake.operators.quantiles import exact_percentiles
from ladderlake.operators.ranking import top_k
from ladderlake.plans.staging import (
    DOC,
    ROSTER_SQL,
    SUPPORT_GEMS_CTE,
    use_rows_cte,
    dictionary_rows,
    documents,
    holdings,
    resolved_use_rows,
    roster_rows,
    stage_price_lines,
    support_gem_rows,
    support_gem_use_rows,
)
from ladderlake.plans.star import (
    FCT_CHARACTERS_CTE,
    HOLDINGS_SQL,
    ITEM_DIMENSION_SQL,
    fct_characters,
    item_keys_from,
)
from ladderlake.sources.landed import accepted_documents, parse_sections, read_ladder_files


def _roster_size(docs: DataFrame) -> DataFrame:
    """Distinct characters per (league, date) on the roster."""
    return roster_rows(docs).groupBy(*DOC).agg(F.countDistinct("character_id").alias("roster"))


# ---------------------------------------------------------------- popularity


def item_popularity(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top k priced unique items per league and day by distinct wearers, with roster share.

    An item counts when its name is in the item dimension (it has been priced); the dimension's
    names are semi-joined, so a name priced in several slots is still counted once.
    """
    docs = documents(spark, root)
    priced = item_keys_from(stage_price_lines(spark, root)).select("item_name").where(
        F.col("item_name").isNotNull()).distinct()
    held = holdings(docs).join(priced, "item_name", "left_semi")
    users = held.groupBy(*DOC, "item_name").agg(F.count(F.lit(1)).alias("users"))
    ranked = top_k(users, DOC, [F.col("users").desc(), F.col("item_name").asc()], k)
    return ranked.join(_roster_size(docs), DOC).select(
        "league", date_key("date").alias("date_id"), F.col("rank").cast("int"), "item_name", "users",
        (F.col("users") / F.col("roster")).alias("share"),
    )


def keystone_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's roster using each keystone, with its keystone flag."""
    docs = documents(spark, root)
    uses = resolved_use_rows(docs, "keystoneUse", "keystones", {"name": "name"})
    users = uses.groupBy(*DOC, "name").agg(F.countDistinct("character_id").alias("users"))
    flags = dictionary_rows(docs, "keystones").groupBy(*DOC, "name").agg(F.bool_or("is_keystone").alias("is_keystone"))
    return users.join(flags, [*DOC, "name"], "left").join(_roster_size(docs), DOC).select(
        "league", date_key("date").alias("date_id"), "name", "is_keystone", "users",
        (F.col("users") / F.col("roster")).alias("share"),
    )


def mastery_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's roster using each mastery."""
    docs = documents(spark, root)
    uses = resolved_use_rows(docs, "masteryUse", "masteries", {"name": "name"})
    users = uses.groupBy(*DOC, "name").agg(F.countDistinct("character_id").alias("users"))
    return users.join(_roster_size(docs), DOC).select(
        "league", date_key("date").alias("date_id"), "name", "users", (F.col("users") / F.col("roster")).alias("share"),
    )


def support_gem_popularity(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top k support gems per active skill, league and day, by distinct characters.

    A use resolves to a gem name through the gem dictionary of any same-named skill entry of the
    same document; both sides carry the document partitioning, so the join adds no exchange.
    """
    docs = documents(spark, root)
    uses = support_gem_use_rows(docs, with_identity=True)
    gems = support_gem_rows(docs).withColumn("support_gem_key", F.col("support_gem_key").cast("int"))
    resolved = uses.join(gems, [*DOC, "name", "support_gem_key"])
    users = resolved.groupBy(*DOC, "name", "support_gem").agg(F.countDistinct("character_id").alias("users"))
    ranked = top_k(users, [*DOC, "name"], [F.col("users").desc(), F.col("support_gem").asc()], k)
    return ranked.select(
        "league", date_key("date").alias("date_id"), F.col("name").alias("skill"), F.col("rank").cast("int"),
        "support_gem", "users",
    )


#: Documents whose wearers one task counts, so that its memory doesn't grow with the history.
DOCUMENTS_A_TASK = 32


def item_share_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Share of each class's characters wearing each unique item, priced or not, per day."""
    ladder = read_ladder_files(spark, root)
    # Counting wearers takes far more memory than a document's body lets Spark expect.
    docs = accepted_documents(ladder, tasks=ladder.count() // DOCUMENTS_A_TASK + 1)
    uses = resolved_use_rows(docs, "uniqueItemUse", "uniqueItems", {"item_name": "name"}, with_class=True)
    users = uses.groupBy(*DOC, "class", "item_name").agg(F.countDistinct("character_id").alias("users"))
    sizes = roster_rows(docs, with_class=True).groupBy(*DOC, "class").agg(
        F.countDistinct("character_id").alias("class_size"))
    u, z = users.alias("u"), sizes.alias("z")
    cond = (F.col("u.league") == F.col("z.league")) & (F.col("u.date") == F.col("z.date")) & (
        F.col("u.class").eqNullSafe(F.col("z.class")))
    return u.join(z, cond).select(
        F.col("u.league").alias("league"), date_key(F.col("u.date")).alias("date_id"), F.col("u.class").alias("class"),
        "item_name", "users", "class_size", (F.col("users") / F.col("class_size")).alias("share"),
    )


# ---------------------------------------------------------------- class and build profiles


def class_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per league, day and class: count, roster share and mean vitals and damage."""
    fct = fct_characters(spark, root)
    per_class = fct.groupBy("league", "date_id", "class").agg(
        F.count(F.lit(1)).alias("characters"),
        F.avg("level").alias("avg_level"), F.avg("life").alias("avg_life"),
        F.avg("energy_shield").alias("avg_energy_shield"), F.avg("dps").alias("avg_dps"),
    )
    day_total = F.sum("characters").over(Window.partitionBy("league", "date_id"))
    return per_class.select(
        "league", "date_id", "class", "characters", (F.col("characters") / day_total).alias("share"),
        "avg_level", "avg_life", "avg_energy_shield", "avg_dps",
    )


def build_archetypes(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top k main damage skills per league, day and class."""
    fct = fct_characters(spark, root).where(F.col("main_dps_skill").isNotNull())
    counts = fct.groupBy("league", "date_id", "class", "main_dps_skill").agg(F.count(F.lit(1)).alias("characters"))
    ranked = top_k(counts, ["league", "date_id", "class"], [F.col("characters").desc(), F.col("main_dps_skill").asc()], k)
    return ranked.select("league", "date_id", "class", F.col("rank").cast("int"), "main_dps_skill", "characters")


ATTRIBUTES = ["level", "life", "energy_shield", "dps"]


def attribute_values(fct: DataFrame) -> DataFrame:
    """``(league, class, attribute, value)`` for the four attributes, nulls dropped."""
    stacked = fct.select(
        "league", "class",
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("double").alias("value"))
                            for a in ATTRIBUTES])).alias("_a"),
    )
    return stacked.select("league", "class", "_a.attribute", "_a.value").where(F.col("value").isNotNull())


def attribute_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles (linear interpolation) of each attribute per league and class, all days.

    Computed from global ranks over range partitions, so a class holding most characters is
    still spread over many tasks.
    """
    values = attribute_values(fct_characters(spark, root))
    return exact_percentiles(values, ["league", "class", "attribute"], "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75})


def delve_depth_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per league, day and class: delvers, mean and deepest delve depth."""
    fct = fct_characters(spark, root).where(F.col("delve_depth").isNotNull())
    return fct.groupBy("league", "date_id", "class").agg(
        F.count(F.lit(1)).alias("delvers"), F.avg("delve_depth").alias("avg_depth"),
        F.max("delve_depth").alias("max_depth"),
    )


# ---------------------------------------------------------------- pairs


def item_cooccurrence_pairs(spark: SparkSession, root: str, min_together: int = 20) -> DataFrame:
    """Pairs of unique items worn together by one character on one day, with count and lift."""
    return cooccurrence_pairs_from(documents(spark, root), min_together)


def basket_pairs(items: Column) -> Column:
    """All unordered pairs ``a < b`` of a sorted, distinct array of item names."""
    return flat_map(items, lambda a, i: F.transform(
        F.filter(items, lambda _, j: j > i), lambda b: F.struct(a.alias("item_a"), b.alias("item_b"))))


def cooccurrence_pairs_from(docs: DataFrame, min_together: int) -> DataFrame:
    """Pair counts over baskets (the items of one character on one day).

    Identical baskets are counted first, so pairs are generated once per distinct basket and
    weighted; a basket is one character's equipment, so its pair list stays small.
    """
    held = holdings(docs)
    baskets = held.groupBy(*DOC, "character_id").agg(F.array_sort(F.collect_set("item_name")).alias("items"))
    weighted = baskets.groupBy("league", "items").agg(F.count(F.lit(1)).alias("n"))
    pairs = weighted.select("league", "n", F.inline(basket_pairs(F.col("items"))))
    together = pairs.groupBy("league", "item_a", "item_b").agg(F.sum("n").alias("together")).where(
        F.col("together") >= min_together)
    users = held.groupBy("league", "item_name").agg(F.count(F.lit(1)).alias("users"))
    days = roster_rows(docs).select("league", "date", "character_id").distinct().groupBy("league").agg(
        F.count(F.lit(1)).alias("n_baskets"))
    ua = users.select("league", F.col("item_name").alias("item_a"), F.col("users").alias("users_a"))
    ub = users.select("league", F.col("item_name").alias("item_b"), F.col("users").alias("users_b"))
    return (
        together.join(ua, ["league", "item_a"]).join(ub, ["league", "item_b"]).join(days, "league")
        .select("league", "item_a", "item_b", "together",
                (F.col("together") * F.col("n_baskets") / (F.col("users_a") * F.col("users_b"))).alias("lift"))
    )


# ---------------------------------------------------------------- churn and careers


def snapshot_days(docs: DataFrame) -> DataFrame:
    """Each league's snapshot days with the previous one: ``league, date, prev_date``."""
    days = docs.select(*DOC).distinct()
    return days.withColumn("prev_date", F.lag("date").over(Window.partitionBy("league").orderBy("date")))


def ladder_churn(spark: SparkSession, root: str) -> DataFrame:
    """Characters entering, leaving and staying between consecutive snapshot days of a league.

    Presence on a day and presence on the day before are unioned and grouped once per
    (league, day, character): a bit mask says which of the two days the character was on.
    """
    docs = documents(spark, root)
    present = roster_rows(docs).select(*DOC, "character_id").distinct()
    days = snapshot_days(docs).where(F.col("prev_date").isNotNull())
    today = present.withColumn("_bit", F.lit(1))
    yesterday = present.join(days.select("league", F.col("prev_date").alias("date"), F.col("date").alias("_next")),
                             DOC).select("league", F.col("_next").alias("date"), "character_id", F.lit(2).alias("_bit"))
    masks = today.unionByName(yesterday).groupBy(*DOC, "character_id").agg(F.bit_or("_bit").alias("_mask"))
    counts = masks.groupBy(*DOC).agg(
        F.count_if(F.col("_mask") == 1).alias("entered"),
        F.count_if(F.col("_mask") == 2).alias("left"),
        F.count_if(F.col("_mask") == 3).alias("stayed"),
    )
    out = days.join(counts, DOC, "left")
    return out.select("league", "date", "prev_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                                        for c in ["entered", "left", "stayed"]])


def ladder_stints(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of consecutive snapshot days a character spends on its league's board."""
    docs = documents(spark, root)
    day_index = docs.select(*DOC).distinct().withColumn(
        "_day", F.row_number().over(Window.partitionBy("league").orderBy("date")))
    per_day = roster_rows(docs).groupBy(*DOC, "character_id").agg(F.max("level").alias("level"))
    indexed = per_day.join(day_index, DOC)
    run = F.col("_day") - F.row_number().over(Window.partitionBy("league", "character_id").orderBy("_day"))
    stints = indexed.withColumn("_run", run).groupBy("league", "character_id", "_run").agg(
        F.min("date").alias("stint_start"), F.max("date").alias("stint_end"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.min_by("level", "date").alias("start_level"), F.max_by("level", "date").alias("end_level"),
    )
    return stints.drop("_run")


def character_progression(spark: SparkSession, root: str) -> DataFrame:
    """Per character and league: first and last day, days present, level gained, best damage."""
    fct = fct_characters(spark, root)
    per_day = fct.groupBy("league", "character_id", "date_id").agg(
        F.max("level").alias("level"), F.max("dps").alias("dps"), F.collect_set("class").alias("classes"))
    return per_day.groupBy("league", "character_id").agg(
        F.min("date_id").alias("_first"), F.max("date_id").alias("_last"),
        F.count(F.lit(1)).cast("int").alias("days_seen"),
        F.min_by("level", "date_id").alias("first_level"), F.max_by("level", "date_id").alias("last_level"),
        F.max("dps").alias("best_dps"),
        F.size(F.array_distinct(F.flatten(F.collect_list("classes")))).cast("int").alias("classes"),
    ).select(
        "league", "character_id", F.to_date(F.col("_first").cast("string"), "yyyyMMdd").alias("first_date"),
        F.to_date(F.col("_last").cast("string"), "yyyyMMdd").alias("last_date"),
        "days_seen", "first_level", "last_level", "best_dps", "classes",
    )


def character_renames(spark: SparkSession, root: str) -> DataFrame:
    """Likely renames: an account's character leaves the board as another of its characters joins.

    For consecutive snapshot days of a league, characters of an account present before and not
    after are matched to characters of the same account present after and not before. When an
    account has several of each that day, they are matched one to one by name order. Hidden
    (null) accounts are never linked.
    """
    docs = documents(spark, root)
    present = roster_rows(docs).where(F.col("account_name").isNotNull()).groupBy(
        *DOC, "character_id", "character_name", "account_name").agg(F.max("level").alias("level"))
    days = snapshot_days(docs).where(F.col("prev_date").isNotNull())
    before = present.join(days.select("league", F.col("prev_date").alias("date"), F.col("date").alias("_next")), DOC)
    after = present.join(days, DOC)
    vanished = before.join(after.select("league", F.col("date").alias("_next"), "character_id"),
                           ["league", "_next", "character_id"], "left_anti")
    appeared = after.join(before.select("league", F.col("_next").alias("date"), "character_id"),
                          ["league", "date", "character_id"], "left_anti")
    order = Window.partitionBy("league", "_day", "account_name").orderBy("character_name", "character_id")
    old = vanished.select("league", F.col("_next").alias("_day"), "account_name", "character_id", "character_name",
                          "level").withColumn("_n", F.row_number().over(order))
    new = appeared.select("league", F.col("date").alias("_day"), "account_name", "character_id", "character_name",
                          "level").withColumn("_n", F.row_number().over(order))
    old = old.select("league", "_day", "account_name", "_n", F.col("character_id").alias("old_character_id"),
                     F.col("character_name").alias("old_character_name"), F.col("level").alias("old_level"))
    new = new.select("league", "_day", "account_name", "_n", F.col("character_id").alias("new_character_id"),
                     F.col("character_name").alias("new_character_name"), F.col("level").alias("new_level"))
    linked = old.join(new, ["league", "_day", "account_name", "_n"])
    return linked.select(
        "league", F.col("_day").alias("date"), "account_name", "old_character_id", "old_character_name",
        "new_character_id", "new_character_name", "old_level", "new_level",
    )


def main_skill_switches(spark: SparkSession, root: str) -> DataFrame:
    """Which main skills characters give up and which they take up instead, per league.

    A switch lies between two successive days on which a character has a main skill.
    """
    days = fct_characters(spark, root).where(F.col("main_dps_skill").isNotNull()).select(
        "league", "date_id", "character_id", F.col("main_dps_skill").alias("to_skill")).distinct()
    before = F.lag("to_skill").over(Window.partitionBy("league", "character_id").orderBy("date_id"))
    return days.withColumn("from_skill", before).where(F.col("from_skill") != F.col("to_skill")).groupBy(
        "league", "from_skill", "to_skill").agg(F.count(F.lit(1)).alias("switches"), F.count_distinct("character_id").alias("characters"))


# ---------------------------------------------------------------- integrity


USE_DICTIONARY = {
    "uniqueItemUse": "uniqueItems",
    "activeSkillUse": "activeSkills",
    "allSkillUse": "allSkills",
    "keystoneUse": "keystones",
    "masteryUse": "masteries",
}


def document_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted document, the structural faults that decoding drops or pads.

    Everything is counted inside the document's row with array functions; no row is exploded.
    """
    docs = documents(spark, root)
    keys = S.ROSTER_KEYS + ["classNames", "skillDetails"] + list(USE_DICTIONARY) + list(USE_DICTIONARY.values())
    d = parse_sections(docs, list(dict.fromkeys(keys)))
    n = F.coalesce(F.size("names"), F.lit(0))
    # F.size is -1 or null for a null array depending on settings; treat both as absent.
    siblings = [F.col(k) for k in S.ROSTER_KEYS[1:]]

    def count_true(conds: list[Column]) -> Column:
        return sum((c.cast("int") for c in conds), F.lit(0)).cast("int")

    short = count_true([c.isNotNull() & (F.size(c) < n) for c in siblings])
    long_ = count_true([c.isNotNull() & (F.size(c) > n) for c in siblings])
    nulls = count_true([c.isNull() for c in siblings])
    class_count = F.coalesce(F.size("classNames"), F.lit(0))
    roster_codes = F.slice(F.coalesce(F.col("classes"), F.array().cast("array<bigint>")), 1, n)
    bad_codes = F.size(F.filter(roster_codes, lambda c: c.isNotNull() & ((c < 0) | (c >= class_count) | F.col("classNames").isNull())))

    def decoded(use_key: str) -> Column:
        """(key, positions) of every decoded member of a posting object."""
        return F.transform(F.map_entries(use_key), lambda e: F.struct(integer_key(e["key"]).alias("k"),
                                                                       prefix_sums(e["value"]).alias("p")))

    def total(arr: Column, fn) -> Column:
        return F.aggregate(F.coalesce(arr, F.array().cast("array<bigint>")), F.lit(0).cast("bigint"),
                           lambda acc, x: acc + x) if fn is None else F.aggregate(
            F.coalesce(F.transform(arr, fn), F.array().cast("array<bigint>")), F.lit(0).cast("bigint"),
            lambda acc, x: acc + x)

    orphan = F.lit(0).cast("bigint")
    outside = F.lit(0).cast("bigint")
    for use_key, dict_key in USE_DICTIONARY.items():
        size_dict = F.coalesce(F.size(dict_key), F.lit(0))
        members = F.filter(decoded(use_key), lambda m: m["k"].isNotNull())
        orphan = orphan + total(members, lambda m: F.when(
            (m["k"] < 0) | (m["k"] >= size_dict) | F.col(dict_key).isNull(),
            F.coalesce(F.size(m["p"]), F.lit(0))).otherwise(0).cast("bigint"))
        outside = outside + total(members, lambda m: F.coalesce(
            F.size(F.filter(m["p"], lambda p: p >= n)), F.lit(0)).cast("bigint"))
    dps_positions = flat_map("skillDetails", lambda s: F.transform(F.map_keys(s["dps"]), lambda k: integer_key(k)))
    outside = outside + F.coalesce(F.size(F.filter(dps_positions, lambda p: p >= n)), F.lit(0)).cast("bigint")
    return d.select(
        *DOC, n.cast("int").alias("roster_size"), short.alias("short_arrays"), long_.alias("long_arrays"),
        nulls.alias("null_arrays"), bad_codes.cast("bigint").alias("bad_class_codes"),
        orphan.alias("orphan_uses"), outside.alias("outside_roster"),
    )


# DuckDB reference SQL for the marts, built on the star schema's reference SQL.
ITEM_POPULARITY_SQL = "WITH " + HOLDINGS_SQL + "," + ITEM_DIMENSION_SQL + """,
users AS (
    SELECT league, date, item_name, count(DISTINCT character_id) AS users
    FROM inventory_uses WHERE item_name IN (SELECT item_name FROM dim_items) GROUP BY ALL
),
roster_size AS (SELECT league, date, count(DISTINCT character_id) AS roster FROM roster GROUP BY ALL)
SELECT u.league, (year(u.date) * 10000 + month(u.date) * 100 + day(u.date))::INT AS date_id,
       row_number() OVER (PARTITION BY u.league, u.date ORDER BY users DESC, item_name ASC)::INT AS rank,
       item_name, users, users / roster AS share
FROM users u JOIN roster_size r USING (league, date)
QUALIFY rank <= 10"""

CLASS_OVERVIEW_SQL = "WITH " + FCT_CHARACTERS_CTE + """
SELECT league, date_id, class, count(*) AS characters,
       count(*) / sum(count(*)) OVER (PARTITION BY league, date_id) AS share,
       avg(level) AS avg_level, avg(life) AS avg_life, avg(energy_shield) AS avg_energy_shield, avg(dps) AS avg_dps
FROM fct GROUP BY league, date_id, class"""

BUILD_ARCHETYPES_SQL = "WITH " + FCT_CHARACTERS_CTE + """
SELECT league, date_id, class,
       row_number() OVER (PARTITION BY league, date_id, class ORDER BY count(*) DESC, main_dps_skill)::INT AS rank,
       main_dps_skill, count(*) AS characters
FROM fct WHERE main_dps_skill IS NOT NULL GROUP BY league, date_id, class, main_dps_skill
QUALIFY rank <= 5"""

DELVE_DEPTH_SUMMARY_SQL = "WITH " + FCT_CHARACTERS_CTE + """
SELECT league, date_id, class, count(*) AS delvers, avg(delve_depth) AS avg_depth, max(delve_depth) AS max_depth
FROM fct WHERE delve_depth IS NOT NULL GROUP BY league, date_id, class"""

ATTRIBUTE_QUARTILES_SQL = "WITH " + FCT_CHARACTERS_CTE + """,
stacked AS (
    SELECT league, class, 'level' AS attribute, level::DOUBLE AS value FROM fct
    UNION ALL SELECT league, class, 'life', life::DOUBLE FROM fct
    UNION ALL SELECT league, class, 'energy_shield', energy_shield::DOUBLE FROM fct
    UNION ALL SELECT league, class, 'dps', dps::DOUBLE FROM fct
)
SELECT league, class, attribute, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75
FROM stacked WHERE value IS NOT NULL GROUP BY league, class, attribute"""

CHARACTER_PROGRESSION_SQL = "WITH " + FCT_CHARACTERS_CTE + """,
spans AS (
    SELECT league, character_id, min(date) AS first_date, max(date) AS last_date,
           count(DISTINCT date)::INT AS days_seen, max(dps) AS best_dps, count(DISTINCT class)::INT AS classes
    FROM fct GROUP BY league, character_id
)
SELECT s.league, s.character_id, s.first_date, s.last_date, s.days_seen,
       (SELECT max(level) FROM fct f WHERE f.league = s.league AND f.character_id = s.character_id
          AND f.date = s.first_date) AS first_level,
       (SELECT max(level) FROM fct f WHERE f.league = s.league AND f.character_id = s.character_id
          AND f.date = s.last_date) AS last_level,
       s.best_dps, s.classes
FROM spans s"""

LADDER_STINTS_SQL = "WITH " + ROSTER_SQL + """,
days AS (
    SELECT league, date, row_number() OVER (PARTITION BY league ORDER BY date) AS day_index
    FROM (SELECT DISTINCT league, date FROM accepted)
),
present AS (
    SELECT r.league, r.character_id, r.date, d.day_index, max(r.level) AS level
    FROM roster r JOIN days d USING (league, date) GROUP BY ALL
),
runs AS (
    SELECT *, day_index - row_number() OVER (PARTITION BY league, character_id ORDER BY day_index) AS run
    FROM present
)
SELECT league, character_id, min(date) AS stint_start, max(date) AS stint_end, count(*)::INT AS days,
       arg_min(level, date) AS start_level, arg_max(level, date) AS end_level
FROM runs GROUP BY league, character_id, run"""

KEYSTONE_POPULARITY_SQL = "WITH " + ROSTER_SQL + "," + use_rows_cte("keystoneUse") + """,
keystone_dictionary AS (
    SELECT league, date, (i - 1) AS index, d[i].name AS name, d[i].isKeystone AS is_keystone
    FROM (SELECT league, date, d, unnest(generate_series(1, len(d))) AS i
          FROM (SELECT league, date, json_transform(body, '{"keystones": [{"name": "VARCHAR", "isKeystone": "BOOLEAN"}]}').keystones AS d
                FROM accepted))
),
flags AS (SELECT league, date, name, bool_or(is_keystone) AS is_keystone FROM keystone_dictionary GROUP BY ALL),
users AS (
    SELECT u.league, u.date, k.name, count(DISTINCT r.character_id) AS users
    FROM uses u
    JOIN roster r ON r.league = u.league AND r.date = u.date AND r.player_id = u.player_id
    JOIN keystone_dictionary k ON k.league = u.league AND k.date = u.date AND k.index = u.key
    GROUP BY ALL
),
roster_size AS (SELECT league, date, count(DISTINCT character_id) AS roster FROM roster GROUP BY ALL)
SELECT u.league, (year(u.date) * 10000 + month(u.date) * 100 + day(u.date))::INT AS date_id, u.name,
       f.is_keystone, u.users, u.users / s.roster AS share
FROM users u JOIN roster_size s USING (league, date)
LEFT JOIN flags f ON f.league = u.league AND f.date = u.date AND f.name IS NOT DISTINCT FROM u.name"""

MASTERY_POPULARITY_SQL = "WITH " + ROSTER_SQL + "," + use_rows_cte("masteryUse") + """,
mastery_dictionary AS (
    SELECT league, date, (i - 1) AS index, d[i].name AS name
    FROM (SELECT league, date, d, unnest(generate_series(1, len(d))) AS i
          FROM (SELECT league, date, json_transform(body, '{"masteries": [{"name": "VARCHAR"}]}').masteries AS d
                FROM accepted))
),
users AS (
    SELECT u.league, u.date, m.name, count(DISTINCT r.character_id) AS users
    FROM uses u
    JOIN roster r ON r.league = u.league AND r.date = u.date AND r.player_id = u.player_id
    JOIN mastery_dictionary m ON m.league = u.league AND m.date = u.date AND m.index = u.key
    GROUP BY ALL
),
roster_size AS (SELECT league, date, count(DISTINCT character_id) AS roster FROM roster GROUP BY ALL)
SELECT u.league, (year(u.date) * 10000 + month(u.date) * 100 + day(u.date))::INT AS date_id, u.name, u.users,
       u.users / s.roster AS share
FROM users u JOIN roster_size s USING (league, date)"""

ITEM_SHARE_BY_CLASS_SQL = "WITH " + HOLDINGS_SQL + """,
class_uses AS (
    SELECT u.league, u.date, r.class, i.name AS item_name, r.character_id
    FROM uses u
    JOIN roster r ON r.league = u.league AND r.date = u.date AND r.player_id = u.player_id
    JOIN item_dictionary i ON i.league = u.league AND i.date = u.date AND i.index = u.key
),
users AS (SELECT league, date, class, item_name, count(DISTINCT character_id) AS users FROM class_uses GROUP BY ALL),
sizes AS (SELECT league, date, class, count(DISTINCT character_id) AS class_size FROM roster GROUP BY ALL)
SELECT u.league, (year(u.date) * 10000 + month(u.date) * 100 + day(u.date))::INT AS date_id, u.class, u.item_name,
       u.users, s.class_size, u.users / s.class_size AS share
FROM users u JOIN sizes s ON s.league = u.league AND s.date = u.date AND s.class IS NOT DISTINCT FROM u.class"""

SUPPORT_GEM_POPULARITY_SQL = "WITH " + ROSTER_SQL + "," + SUPPORT_GEMS_CTE + """,
resolved AS (
    SELECT g.league, g.date, g.name, d.e.key AS support_gem, r.character_id
    FROM gem_uses g
    JOIN roster r ON r.league = g.league AND r.date = g.date AND r.player_id = g.player_id
    JOIN gem_dictionary d ON d.league = g.league AND d.date = g.date AND d.name = g.name
         AND d.e.value = g.support_gem_key
),
users AS (SELECT league, date, name, support_gem, count(DISTINCT character_id) AS users FROM resolved GROUP BY ALL)
SELECT league, (year(date) * 10000 + month(date) * 100 + day(date))::INT AS date_id, name AS skill,
       row_number() OVER (PARTITION BY league, date, name ORDER BY users DESC, support_gem)::INT AS rank,
       support_gem, users
FROM users QUALIFY rank <= 5"""

ITEM_COOCCURRENCE_PAIRS_SQL = "WITH " + HOLDINGS_SQL + """,
held AS (SELECT DISTINCT league, date, character_id, item_name FROM inventory_uses),
together AS (
    SELECT a.league, a.item_name AS item_a, b.item_name AS item_b, count(*) AS together
    FROM held a JOIN held b ON a.league = b.league AND a.date = b.date AND a.character_id = b.character_id
         AND a.item_name < b.item_name
    GROUP BY ALL HAVING count(*) >= 20
),
users AS (SELECT league, item_name, count(*) AS users FROM held GROUP BY ALL),
baskets AS (SELECT league, count(*) AS n FROM (SELECT DISTINCT league, date, character_id FROM roster) GROUP BY ALL)
SELECT t.league, t.item_a, t.item_b, t.together, t.together * n.n / (ua.users * ub.users) AS lift
FROM together t JOIN users ua ON ua.league = t.league AND ua.item_name = t.item_a
JOIN users ub ON ub.league = t.league AND ub.item_name = t.item_b JOIN baskets n ON n.league = t.league"""

LADDER_CHURN_SQL = "WITH " + ROSTER_SQL + """,
days AS (
    SELECT league, date, lag(date) OVER (PARTITION BY league ORDER BY date) AS prev_date
    FROM (SELECT DISTINCT league, date FROM accepted)
),
present AS (SELECT DISTINCT league, date, character_id FROM roster)
SELECT d.league, d.date, d.prev_date,
       (SELECT count(*) FROM present s WHERE s.league = d.league AND s.date = d.date
          AND NOT EXISTS (SELECT 1 FROM present p WHERE p.league = d.league AND p.date = d.prev_date
                          AND p.character_id = s.character_id)) AS entered,
       (SELECT count(*) FROM present p WHERE p.league = d.league AND p.date = d.prev_date
          AND NOT EXISTS (SELECT 1 FROM present s WHERE s.league = d.league AND s.date = d.date
                          AND s.character_id = p.character_id)) AS left,
       (SELECT count(*) FROM present s WHERE s.league = d.league AND s.date = d.date
          AND EXISTS (SELECT 1 FROM present p WHERE p.league = d.league AND p.date = d.prev_date
                      AND p.character_id = s.character_id)) AS stayed
FROM days d WHERE d.prev_date IS NOT NULL"""

MAIN_SKILL_SWITCHES_SQL = "WITH " + FCT_CHARACTERS_CTE + """,
days AS (SELECT DISTINCT league, date, character_id, main_dps_skill AS to_skill FROM fct WHERE main_dps_skill IS NOT NULL),
pairs AS (SELECT *, lag(to_skill) OVER (PARTITION BY league, character_id ORDER BY date) AS from_skill FROM days)
SELECT league, from_skill, to_skill, count(*) AS switches, count(DISTINCT character_id) AS characters
FROM pairs WHERE from_skill <> to_skill GROUP BY ALL"""
