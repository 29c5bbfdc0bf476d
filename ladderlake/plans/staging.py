"""Staging: decode accepted leaderboard documents and type the price lines.

Positions and dictionary keys are valid inside one document only, so every lookup from a
position or key to a value (a character's identity, a class name, an item name) is resolved
inside the document's own row with array indexing. No staging step joins on (date, position);
the only shuffle is the one that picks each file's current landing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake import schemas as S
from ladderlake.functions import flat_map, integer_key, prefix_sums, round_half_away, round_to_long, safe_get, surrogate_key
from ladderlake.operators.decode import explode_dictionary, explode_postings
from ladderlake.plans.landing import land_price_feeds
from ladderlake.sources.landed import (
    CURRENT_PRICE_LINES_SQL,
    LADDER_VERDICTS_SQL,
    accepted_documents,
    parse_sections,
    read_ladder_files,
)

DOC = ["league", "date"]

# Output name -> roster array holding it, in the order the roster columns are published.
ROSTER_SIBLINGS = {
    "account_name": "accounts",
    "class_code": "classes",
    "level": "levels",
    "life": "life",
    "energy_shield": "energyShield",
    "delve_depth": "delveSolo",
}

# Dictionary arrays and the element fields each publishes (output name -> JSON field).
DICTIONARIES = {
    "uniqueItems": {"name": "name", "type": "type"},
    "activeSkills": {"dps_name": "dpsName", "name": "name"},
    "allSkills": {"name": "name"},
    "keystones": {"is_keystone": "isKeystone", "name": "name", "type": "type"},
    "masteries": {"name": "name"},
}

DAMAGE_SLOTS = [
    "dps", "physical_percentage", "lightning_percentage", "cold_percentage",
    "fire_percentage", "chaos_percentage", "dps_type_id",
]


def documents(spark: SparkSession, root: str) -> DataFrame:
    """Accepted leaderboard documents of the landed table under ``root``."""
    return accepted_documents(read_ladder_files(spark, root))


def character_key(name: Column, account: Column) -> Column:
    """Stable character key: MD5 of ``name-account``, nulls as empty text."""
    return surrogate_key(name, account)


# ---------------------------------------------------------------- roster


def roster_rows(docs: DataFrame, with_class: bool = False) -> DataFrame:
    """One row per document and roster position, siblings zipped onto ``names``.

    With ``with_class`` the class code is also decoded through the same document's class
    dictionary, inside the row, so another day's dictionary can never be used.
    """
    keys = S.ROSTER_KEYS + (["classNames"] if with_class else [])
    parsed = parse_sections(docs, keys)

    def element(name: Column, i: Column) -> Column:
        fields = [i.alias("player_id"), name.alias("character_name")]
        fields += [F.get(F.col(src), i).alias(out) for out, src in ROSTER_SIBLINGS.items()]
        if with_class:
            fields.append(safe_get(F.col("classNames"), F.get(F.col("classes"), i)).alias("class"))
        return F.struct(*fields)

    rows = parsed.select(*DOC, F.inline(F.transform("names", element)))
    return rows.withColumn("character_id", character_key(F.col("character_name"), F.col("account_name")))


def stage_roster_from(docs: DataFrame) -> DataFrame:
    """The staged roster columns of accepted documents ``docs``."""
    return roster_rows(docs).select(
        *DOC, "player_id", "character_id", "character_name", "account_name",
        "class_code", "level", "life", "energy_shield", "delve_depth",
    )


def stage_roster(spark: SparkSession, root: str) -> DataFrame:
    """Daily roster: one row per accepted document and position, with a stable character key."""
    return stage_roster_from(documents(spark, root))


# ---------------------------------------------------------------- dictionaries


def dictionary_rows(docs: DataFrame, key: str) -> DataFrame:
    """One row per element of a dictionary array of each document, keyed by its position."""
    parsed = parse_sections(docs, [key])
    fields = DICTIONARIES.get(key)
    rows = explode_dictionary(parsed, DOC, key, fields)
    return rows.withColumn("index", F.col("index").cast("int"))


def stage_class_names(spark: SparkSession, root: str) -> DataFrame:
    """Class dictionary of each accepted document: (position, class name)."""
    rows = dictionary_rows(documents(spark, root), "classNames")
    return rows.select(*DOC, "index", F.col("value").alias("class_name"))


def stage_unique_items(spark: SparkSession, root: str) -> DataFrame:
    """Unique item dictionary of each accepted document: (position, name, type)."""
    return dictionary_rows(documents(spark, root), "uniqueItems").select(*DOC, "index", "name", "type")


def stage_active_skills(spark: SparkSession, root: str) -> DataFrame:
    """Active skill dictionary of each accepted document: (position, damage name, name)."""
    return dictionary_rows(documents(spark, root), "activeSkills").select(*DOC, "index", "dps_name", "name")


def stage_all_skills(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary of all skills of each accepted document: (position, name)."""
    return dictionary_rows(documents(spark, root), "allSkills").select(*DOC, "index", "name")


def stage_keystones(spark: SparkSession, root: str) -> DataFrame:
    """Keystone dictionary of each accepted document: (position, flag, name, type)."""
    return dictionary_rows(documents(spark, root), "keystones").select(*DOC, "index", "is_keystone", "name", "type")


def stage_masteries(spark: SparkSession, root: str) -> DataFrame:
    """Mastery dictionary of each accepted document: (position, name)."""
    return dictionary_rows(documents(spark, root), "masteries").select(*DOC, "index", "name")


# ---------------------------------------------------------------- posting lists


def use_rows(docs: DataFrame, use_key: str) -> DataFrame:
    """Decoded posting lists of one ``*Use`` object: ``(key, list_index, player_id)`` rows."""
    parsed = parse_sections(docs, [use_key])
    return explode_postings(parsed, DOC, use_key).select(*DOC, "key", F.col("list_index").cast("int"), "player_id")


def stage_unique_item_use(spark: SparkSession, root: str) -> DataFrame:
    """Who wears each unique item: one row per (item key, player position)."""
    return use_rows(documents(spark, root), "uniqueItemUse")


def stage_active_skill_use(spark: SparkSession, root: str) -> DataFrame:
    """Who uses each active skill: one row per (skill key, player position)."""
    return use_rows(documents(spark, root), "activeSkillUse")


def stage_all_skill_use(spark: SparkSession, root: str) -> DataFrame:
    """Who uses each skill of any kind: one row per (skill key, player position)."""
    return use_rows(documents(spark, root), "allSkillUse")


def stage_keystone_use(spark: SparkSession, root: str) -> DataFrame:
    """Who uses each keystone: one row per (keystone key, player position)."""
    return use_rows(documents(spark, root), "keystoneUse")


def stage_mastery_use(spark: SparkSession, root: str) -> DataFrame:
    """Who uses each mastery: one row per (mastery key, player position)."""
    return use_rows(documents(spark, root), "masteryUse")


def resolved_use_rows(docs: DataFrame, use_key: str, dict_key: str, dict_fields: dict[str, str],
                      with_class: bool = False) -> DataFrame:
    """Decoded use rows with the dictionary entry and the character resolved in-document.

    Returns ``league, date, key, player_id, character_id`` plus ``dict_fields`` (and ``class``,
    decoded through the same document, with ``with_class``); a row whose key has no dictionary
    entry or whose position lies outside the roster is dropped, as an inner join on (date, key)
    and (date, position) would drop it.
    """
    extra = ["classes", "classNames"] if with_class else []
    parsed = parse_sections(docs, [use_key, dict_key, "names", "accounts", *extra])

    # Each position's key and class are worked out once, however many entries it uses.
    def character(name: Column, i: Column) -> Column:
        classes = [safe_get(F.col("classNames"), F.get("classes", i)).alias("class")] if with_class else []
        return F.struct(character_key(name, F.get("accounts", i)).alias("character_id"), *classes)

    parsed = parsed.select(*DOC, use_key, dict_key, F.transform("names", character).alias("_characters"))

    # A member's key is parsed and looked up once, then its positions are expanded.
    members = F.transform(F.map_entries(use_key), lambda e: F.struct(integer_key(e["key"]).alias("key"), e["value"].alias("gaps")))
    members = F.filter(members, lambda m: (m["key"] >= 0) & (m["key"] < F.size(dict_key)))
    members = F.transform(members, lambda m: F.struct(
        m["key"].alias("key"), F.get(dict_key, m["key"]).alias("_entry"), prefix_sums(m["gaps"]).alias("_positions")))
    members = F.transform(members, lambda m: F.struct(
        m["key"].alias("key"), *[m["_entry"][src].alias(out) for out, src in dict_fields.items()], m["_positions"].alias("_positions"),
        F.transform(m["_positions"], lambda pos: safe_get(F.col("_characters"), pos)).alias("_users")))
    rows = parsed.select(*DOC, F.inline(members)).select(*DOC, "key", *dict_fields, F.inline(F.arrays_zip("_positions", "_users")))
    return rows.where(F.col("_users").isNotNull()).select(
        *DOC, "key", F.col("_positions").cast("int").alias("player_id"), "_users.character_id", *dict_fields, *(["_users.class"] if with_class else []))


def holdings(docs: DataFrame) -> DataFrame:
    """Distinct ``(league, date, character_id, item_name)``: unique items each character wears.

    Resolved like the inventory fact but without the price dimension. The de-duplication is
    keyed by the document and reuses its partitioning.
    """
    rows = resolved_use_rows(docs, "uniqueItemUse", "uniqueItems", {"item_name": "name"})
    return rows.select(*DOC, "character_id", "item_name").distinct()


# ---------------------------------------------------------------- skill details


def skill_damage_rows(docs: DataFrame, with_identity: bool = False) -> DataFrame:
    """One row per skill entry and damage-map member: ``name, player_id`` and the 7 rounded slots.

    With ``with_identity`` the character at that position is resolved in-document as
    ``character_name, account_name, character_id`` (null names past the roster).
    """
    keys = ["skillDetails"] + (["names", "accounts"] if with_identity else [])
    parsed = parse_sections(docs, keys)

    def member(skill: Column, entry: Column) -> Column:
        pid = entry["pid"]
        fields = [skill["name"].alias("name"), pid.alias("player_id")]
        fields += [round_to_long(F.get(entry["value"], i)).alias(slot) for i, slot in enumerate(DAMAGE_SLOTS)]
        if with_identity:
            fields += [safe_get(F.col("names"), pid).alias("character_name"),
                       safe_get(F.col("accounts"), pid).alias("account_name")]
        return F.struct(*fields)

    def entries(skill: Column) -> Column:
        """The skill's damage members with their position parsed once."""
        return F.transform(F.map_entries(skill["dps"]), lambda e: F.struct(
            integer_key(e["key"]).alias("pid"), e["value"].alias("value")))

    flat = flat_map("skillDetails", lambda s: F.transform(entries(s), lambda e: member(s, e)))
    rows = parsed.select(*DOC, F.inline(flat)).where(F.col("player_id").isNotNull())
    if with_identity:
        rows = rows.withColumn("character_id", character_key(F.col("character_name"), F.col("account_name")))
    return rows


def stage_skill_dps(spark: SparkSession, root: str) -> DataFrame:
    """Damage and element shares per skill and player position, rounded to whole numbers."""
    return skill_damage_rows(documents(spark, root)).select(*DOC, "name", "player_id", *DAMAGE_SLOTS)


def support_gem_rows(docs: DataFrame) -> DataFrame:
    """Each skill entry's support gem dictionary: ``name, support_gem, support_gem_key``."""
    parsed = parse_sections(docs, ["skillDetails"])
    flat = flat_map(
        "skillDetails",
        lambda s: F.transform(
            F.map_entries(s["supportGems"]["dictionary"]),
            lambda e: F.struct(s["name"].alias("name"), e["key"].alias("support_gem"), e["value"].alias("support_gem_key")),
        ),
    )
    return parsed.select(*DOC, F.inline(flat))


def stage_support_gems(spark: SparkSession, root: str) -> DataFrame:
    """Support gem dictionary of each skill: (skill, gem name, gem key)."""
    return support_gem_rows(documents(spark, root))


def support_gem_use_rows(docs: DataFrame, with_identity: bool = False) -> DataFrame:
    """Player positions using each support gem with each skill; sums restart per (entry, gem).

    With ``with_identity`` the character at each position is resolved in-document as
    ``character_id``; positions outside the roster are then dropped.
    """
    parsed = parse_sections(docs, ["skillDetails"] + (["names", "accounts"] if with_identity else []))

    def member(skill: Column, entry: Column) -> Column:
        key = integer_key(entry["key"])

        def use(pos: Column) -> Column:
            fields = [skill["name"].alias("name"), key.alias("support_gem_key"), pos.cast("int").alias("player_id")]
            if with_identity:
                fields += [((pos >= 0) & (pos < F.size("names"))).alias("_in_roster"),
                           character_key(safe_get(F.col("names"), pos), safe_get(F.col("accounts"), pos)).alias("character_id")]
            return F.struct(*fields)

        return F.transform(prefix_sums(entry["value"]), use)

    flat = flat_map("skillDetails", lambda s: flat_map(F.map_entries(s["supportGems"]["use"]), lambda e: member(s, e)))
    rows = parsed.select(*DOC, F.inline(flat)).where(F.col("support_gem_key").isNotNull())
    if with_identity:
        rows = rows.where(F.col("_in_roster")).drop("_in_roster")
    return rows


def stage_support_gem_use(spark: SparkSession, root: str) -> DataFrame:
    """Which player positions use each support gem with each skill."""
    return support_gem_use_rows(documents(spark, root))


# ---------------------------------------------------------------- prices


def staged_price_lines(landed: DataFrame, price_scale: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """The seven modelled item feeds as one table tagged by feed, prices rounded half away.

    ``keep`` names extra landed columns to carry along.
    """
    prices = {"chaosvalue", "exaltedvalue", "divinevalue"}
    cols = [
        round_half_away(F.col(name.lower()), price_scale).alias(name.lower()) if name.lower() in prices else name.lower()
        for name, _ in S.PRICE_FIELDS
    ]
    return landed.where(F.col("feed").isin(S.MODELLED_FEEDS)).select(
        "league", "date", F.col("feed").alias("source_table"), "line_no", *cols, *keep
    )


def stage_price_lines(spark: SparkSession, root: str, price_scale: int = 0) -> DataFrame:
    """Typed lines of the seven modelled item feeds, prices rounded to ``price_scale`` decimals."""
    return staged_price_lines(land_price_feeds(spark, root, tuple(S.MODELLED_FEEDS)), price_scale)


# DuckDB reference SQL for the decoders, built on the shared CTEs of the landed sources.
ROSTER_SQL = LADDER_VERDICTS_SQL + r""",
roster_docs AS (
    SELECT league, date, json_transform(body, '{"names": ["VARCHAR"], "accounts": ["VARCHAR"],
        "classes": ["BIGINT"], "levels": ["BIGINT"], "life": ["BIGINT"], "energyShield": ["BIGINT"],
        "delveSolo": ["BIGINT"], "classNames": ["VARCHAR"]}') AS d
    FROM accepted
),
roster_positions AS (
    SELECT league, date, d, unnest(generate_series(1, len(d.names))) AS i FROM roster_docs
),
roster AS (
    SELECT league, date, (i - 1)::INT AS player_id,
           md5(coalesce(d.names[i], '') || '-' || coalesce(d.accounts[i], '')) AS character_id,
           d.names[i] AS character_name, d.accounts[i] AS account_name, d.classes[i] AS class_code,
           d.levels[i] AS level, d.life[i] AS life, d.energyShield[i] AS energy_shield,
           d.delveSolo[i] AS delve_depth,
           CASE WHEN d.classes[i] >= 0 AND d.classes[i] < len(d.classNames)
                THEN d.classNames[d.classes[i] + 1] END AS class
    FROM roster_positions
)"""

STAGE_ROSTER_SQL = "WITH " + ROSTER_SQL + """
SELECT league, date, player_id, character_id, character_name, account_name, class_code, level, life,
       energy_shield, delve_depth FROM roster"""


def use_rows_cte(use_key: str, name: str = "uses") -> str:
    """DuckDB CTEs decoding one posting object of ``accepted`` by a window sum; the last is ``name``."""
    return f"""
{name}_members AS (
    SELECT league, date, unnest(map_entries(json_transform(body, '{{"{use_key}": "MAP(VARCHAR, BIGINT[])"}}').{use_key})) AS e
    FROM accepted
),
{name}_elements AS (
    SELECT league, date, e.key AS member, TRY_CAST(e.key AS INTEGER) AS key, e.value AS gaps,
           unnest(generate_series(0, len(e.value) - 1)) AS list_index
    FROM {name}_members WHERE regexp_full_match(e.key, '-?[0-9]+')
),
{name} AS (
    SELECT league, date, key, list_index::INT AS list_index,
           (sum(gaps[list_index + 1]) OVER (PARTITION BY league, date, member ORDER BY list_index
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INT AS player_id
    FROM {name}_elements WHERE key IS NOT NULL
)"""


def use_rows_sql(use_key: str, name: str = "uses") -> str:
    """The verdict CTEs followed by :func:`use_rows_cte`."""
    return LADDER_VERDICTS_SQL + "," + use_rows_cte(use_key, name)


STAGE_UNIQUE_ITEM_USE_SQL = "WITH " + use_rows_sql("uniqueItemUse") + """
SELECT league, date, key, list_index, player_id FROM uses"""

STAGE_MASTERY_USE_SQL = "WITH " + use_rows_sql("masteryUse") + """
SELECT league, date, key, list_index, player_id FROM uses"""

SKILL_DPS_CTE = r"""
skill_entries AS (
    SELECT league, date, unnest(json_transform(body,
        '{"skillDetails": [{"name": "VARCHAR", "dps": "MAP(VARCHAR, DOUBLE[])"}]}').skillDetails) AS s
    FROM accepted
),
skill_members AS (
    SELECT league, date, s.name AS name, unnest(map_entries(s.dps)) AS e FROM skill_entries
),
skill_dps AS (
    SELECT league, date, name, TRY_CAST(e.key AS INTEGER) AS player_id,
           round(e.value[1])::BIGINT AS dps, round(e.value[2])::BIGINT AS physical_percentage,
           round(e.value[3])::BIGINT AS lightning_percentage, round(e.value[4])::BIGINT AS cold_percentage,
           round(e.value[5])::BIGINT AS fire_percentage, round(e.value[6])::BIGINT AS chaos_percentage,
           round(e.value[7])::BIGINT AS dps_type_id
    FROM skill_members WHERE regexp_full_match(e.key, '-?[0-9]+')
)"""
SKILL_DPS_SQL = LADDER_VERDICTS_SQL + "," + SKILL_DPS_CTE

STAGE_SKILL_DPS_SQL = "WITH " + SKILL_DPS_SQL + """
SELECT * FROM skill_dps"""

STAGE_UNIQUE_ITEMS_SQL = "WITH " + LADDER_VERDICTS_SQL + r""",
items AS (
    SELECT league, date, json_transform(body, '{"uniqueItems": [{"name": "VARCHAR", "type": "VARCHAR"}]}').uniqueItems AS d
    FROM accepted
)
SELECT league, date, (i - 1)::INT AS index, d[i].name AS name, d[i].type AS type
FROM (SELECT league, date, d, unnest(generate_series(1, len(d))) AS i FROM items)"""

STAGE_PRICE_LINES_SQL = "WITH " + CURRENT_PRICE_LINES_SQL + """
SELECT league, date, feed AS source_table, line_no, id, name, levelRequired AS levelrequired,
       baseType AS basetype, links, itemClass AS itemclass, implicitModifiers AS implicitmodifiers,
       explicitModifiers AS explicitmodifiers, flavourText AS flavourtext, itemType AS itemtype,
       round(chaosValue)::DECIMAL(38,0) AS chaosvalue, round(exaltedValue)::DECIMAL(38,0) AS exaltedvalue,
       round(divineValue)::DECIMAL(38,0) AS divinevalue, count, detailsId AS detailsid,
       listingCount AS listingcount, variant
FROM price_current
WHERE feed IN ('unique_weapon', 'unique_armour', 'unique_accessory', 'unique_flask', 'unique_jewel',
               'skill_gem', 'cluster_jewel')"""


def dictionary_sql(key: str, json_type: str, columns: str) -> str:
    """DuckDB reference SQL for one dictionary array; ``columns`` select from element ``d[i]``."""
    return "WITH " + LADDER_VERDICTS_SQL + f""",
dictionary AS (
    SELECT league, date, json_transform(body, '{{"{key}": {json_type}}}').{key} AS d FROM accepted
)
SELECT league, date, (i - 1)::INT AS index, {columns}
FROM (SELECT league, date, d, unnest(generate_series(1, len(d))) AS i FROM dictionary)"""


STAGE_CLASS_NAMES_SQL = dictionary_sql("classNames", '["VARCHAR"]', "d[i] AS class_name")
STAGE_ACTIVE_SKILLS_SQL = dictionary_sql(
    "activeSkills", '[{"name": "VARCHAR", "dpsName": "VARCHAR"}]', "d[i].dpsName AS dps_name, d[i].name AS name")
STAGE_ALL_SKILLS_SQL = dictionary_sql("allSkills", '[{"name": "VARCHAR"}]', "d[i].name AS name")
STAGE_KEYSTONES_SQL = dictionary_sql(
    "keystones", '[{"name": "VARCHAR", "isKeystone": "BOOLEAN", "type": "VARCHAR"}]',
    "d[i].isKeystone AS is_keystone, d[i].name AS name, d[i].type AS type")
STAGE_MASTERIES_SQL = dictionary_sql("masteries", '[{"name": "VARCHAR"}]', "d[i].name AS name")

STAGE_ACTIVE_SKILL_USE_SQL = "WITH " + use_rows_sql("activeSkillUse") + """
SELECT league, date, key, list_index, player_id FROM uses"""
STAGE_ALL_SKILL_USE_SQL = "WITH " + use_rows_sql("allSkillUse") + """
SELECT league, date, key, list_index, player_id FROM uses"""
STAGE_KEYSTONE_USE_SQL = "WITH " + use_rows_sql("keystoneUse") + """
SELECT league, date, key, list_index, player_id FROM uses"""

SUPPORT_GEMS_CTE = r"""
gem_entries AS (
    SELECT league, date, unnest(json_transform(body, '{"skillDetails": [{"name": "VARCHAR",
        "supportGems": {"dictionary": "MAP(VARCHAR, BIGINT)", "use": "MAP(VARCHAR, BIGINT[])"}}]}').skillDetails) AS s
    FROM accepted
),
entry_ids AS (SELECT row_number() OVER () AS entry, * FROM gem_entries),
gem_dictionary AS (
    SELECT league, date, s.name AS name, unnest(map_entries(s.supportGems.dictionary)) AS e FROM entry_ids
),
gem_lists AS (
    SELECT league, date, entry, s.name AS name, unnest(map_entries(s.supportGems.use)) AS e FROM entry_ids
),
gem_elements AS (
    SELECT league, date, entry, name, e.key AS member, TRY_CAST(e.key AS INTEGER) AS support_gem_key, e.value AS gaps,
           unnest(generate_series(0, len(e.value) - 1)) AS list_index
    FROM gem_lists WHERE regexp_full_match(e.key, '-?[0-9]+')
),
gem_uses AS (
    SELECT league, date, name, support_gem_key,
           (sum(gaps[list_index + 1]) OVER (PARTITION BY league, date, entry, member ORDER BY list_index
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INT AS player_id
    FROM gem_elements WHERE support_gem_key IS NOT NULL
)"""
SUPPORT_GEMS_SQL = LADDER_VERDICTS_SQL + "," + SUPPORT_GEMS_CTE

STAGE_SUPPORT_GEMS_SQL = "WITH " + SUPPORT_GEMS_SQL + """
SELECT league, date, name, e.key AS support_gem, e.value AS support_gem_key FROM gem_dictionary"""

STAGE_SUPPORT_GEM_USE_SQL = "WITH " + SUPPORT_GEMS_SQL + """
SELECT league, date, name, support_gem_key, player_id FROM gem_uses"""
