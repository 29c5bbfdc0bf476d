"""Input schemas and the domain constants every job shares.

Readers always use explicit schemas: landed tables are read with the declared column types, and
leaderboard documents are parsed with per-section JSON schemas, so no job infers types from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 top-level keys a leaderboard document must hold to be accepted, in checking order.
DOCUMENT_KEYS = [
    "names", "accounts", "classes", "levels", "life", "energyShield", "delveSolo",
    "classNames", "uniqueItems", "activeSkills", "allSkills", "keystones", "masteries",
    "uniqueItemUse", "activeSkillUse", "allSkillUse", "keystoneUse", "masteryUse", "skillDetails",
]

# The seven parallel roster arrays; `names` sets the roster length.
ROSTER_KEYS = ["names", "accounts", "classes", "levels", "life", "energyShield", "delveSolo"]

# The 13 sections a document is split into: the roster arrays together, then each other key
# on its own, named by the key in lower case.
SECTION_KEYS = [
    "classNames", "uniqueItems", "activeSkills", "allSkills", "keystones", "masteries",
    "uniqueItemUse", "activeSkillUse", "allSkillUse", "keystoneUse", "masteryUse", "skillDetails",
]
ROSTER_SECTION = "build_dims"

# Posting-list objects: dictionary key (decimal string) -> gaps between ascending positions.
USE_KEYS = ["uniqueItemUse", "activeSkillUse", "allSkillUse", "keystoneUse", "masteryUse"]

POSTINGS = T.MapType(T.StringType(), T.ArrayType(T.LongType()))

# JSON schema of each document section. Damage tuples may carry fractions, so they are read as
# wide decimals and rounded afterwards.
SECTION_SCHEMAS: dict[str, T.DataType] = {
    "names": T.ArrayType(T.StringType()),
    "accounts": T.ArrayType(T.StringType()),
    "classes": T.ArrayType(T.LongType()),
    "levels": T.ArrayType(T.LongType()),
    "life": T.ArrayType(T.LongType()),
    "energyShield": T.ArrayType(T.LongType()),
    "delveSolo": T.ArrayType(T.LongType()),
    "classNames": T.ArrayType(T.StringType()),
    "uniqueItems": T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("type", T.StringType())])),
    "activeSkills": T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("dpsName", T.StringType())])),
    "allSkills": T.ArrayType(T.StructType([T.StructField("name", T.StringType())])),
    "keystones": T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("isKeystone", T.BooleanType()),
        T.StructField("type", T.StringType())])),
    "masteries": T.ArrayType(T.StructType([T.StructField("name", T.StringType())])),
    "uniqueItemUse": POSTINGS,
    "activeSkillUse": POSTINGS,
    "allSkillUse": POSTINGS,
    "keystoneUse": POSTINGS,
    "masteryUse": POSTINGS,
    "skillDetails": T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("dps", T.MapType(T.StringType(), T.ArrayType(T.DecimalType(38, 12)))),
        T.StructField("supportGems", T.StructType([
            T.StructField("dictionary", T.MapType(T.StringType(), T.LongType())),
            T.StructField("use", POSTINGS),
        ])),
    ])),
}


def document_schema(keys: list[str]) -> T.StructType:
    """JSON schema holding only ``keys``; the parser skips every other key of the document."""
    return T.StructType([T.StructField(k, SECTION_SCHEMAS[k]) for k in keys])


LADDER_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("league", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# The 17 declared fields of an item price line, with their landed names.
PRICE_FIELDS = [
    ("id", T.LongType()), ("name", T.StringType()), ("levelRequired", T.LongType()),
    ("baseType", T.StringType()), ("links", T.LongType()), ("itemClass", T.StringType()),
    ("implicitModifiers", T.StringType()), ("explicitModifiers", T.StringType()),
    ("flavourText", T.StringType()), ("itemType", T.StringType()),
    ("chaosValue", T.DoubleType()), ("exaltedValue", T.DoubleType()), ("divineValue", T.DoubleType()),
    ("count", T.LongType()), ("detailsId", T.StringType()), ("listingCount", T.LongType()),
    ("variant", T.StringType()),
]

LANDING_FIELDS = [
    T.StructField("file_name", T.StringType()),
    T.StructField("league", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
]

PRICE_LINES = T.StructType(LANDING_FIELDS + [T.StructField(n, t) for n, t in PRICE_FIELDS])

OFFER = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("payCurrencyId", T.LongType()),
    T.StructField("getCurrencyId", T.LongType()), T.StructField("sampleTimeUtc", T.TimestampType()),
    T.StructField("count", T.LongType()), T.StructField("value", T.DoubleType()),
    T.StructField("listingCount", T.LongType()),
])

CURRENCY_FIELDS = [
    ("currencyTypeName", T.StringType()), ("currencyId", T.LongType()), ("pay", OFFER), ("receive", OFFER),
    ("chaosEquivalent", T.DoubleType()), ("detailsId", T.StringType()),
]

CURRENCY_LINES = T.StructType(LANDING_FIELDS + [T.StructField(n, t) for n, t in CURRENCY_FIELDS])

# The feeds whose files hold currency lines; all others hold item price lines.
CURRENCY_FEEDS = ["currency", "fragment"]

# Item feeds that the star schema models, and the five of them that price unique items.
MODELLED_FEEDS = [
    "unique_weapon", "unique_armour", "unique_accessory", "unique_flask", "unique_jewel",
    "skill_gem", "cluster_jewel",
]
UNIQUE_FEEDS = ["unique_weapon", "unique_armour", "unique_accessory", "unique_flask", "unique_jewel"]
UNPRICED_IN_DIMENSION = ["skill_gem", "cluster_jewel"]

# Feeds whose items take a fixed slot name in the item dimension; others keep their item type.
FEED_SLOTS = {"unique_flask": "Flask", "unique_jewel": "Jewel", "unique_weapon": "Weapon"}

# Item types that can carry linked sockets; an unknown link count on them means 0.
LINKABLE_TYPES = ["Body Armour", "Two Handed Sword", "Two Handed Axe", "Bow", "Two Handed Mace", "Staff"]
# The one item outside those types whose link count is always 6.
ALWAYS_SIX_LINKED = "Oni-Goroshi"

# The two reference currencies, by their exact names.
DIVINE_CURRENCY = "Divine Sigil"
EXALTED_CURRENCY = "Exalted Sigil"
