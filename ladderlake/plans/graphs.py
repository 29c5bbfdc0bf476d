"""Co-wear graphs, frequent item sets and build similarity.

Baskets are the unique items one character wears on one day. A basket is bounded by a
character's equipment, so generating the pairs or triples inside one basket is cheap; identical
baskets are counted first and expanded once, weighted by their count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderlake.functions import flat_map
from ladderlake.operators.graph import connected_components, pagerank
from ladderlake.operators.joins import materialize
from ladderlake.operators.ranking import top_k
from ladderlake.plans.marts import basket_pairs, cooccurrence_pairs_from
from ladderlake.plans.staging import DOC, documents, holdings, resolved_use_rows, use_rows_cte
from ladderlake.plans.star import HOLDINGS_SQL


def cowear_graph(spark: SparkSession, root: str, min_together: int):
    """Vertices (items held at least once) and weighted edges (pairs worn together) per league."""
    docs = materialize(documents(spark, root))
    held = holdings(docs)
    nodes = held.select("league", F.col("item_name").alias("id")).distinct()
    pairs = cooccurrence_pairs_from(docs, min_together).select(
        "league", F.col("item_a").alias("src"), F.col("item_b").alias("dst"), F.col("together").alias("weight"))
    return nodes, pairs


def item_cousage_components(spark: SparkSession, root: str, min_together: int = 20) -> DataFrame:
    """Connected communities of items worn together, per league (labelled by smallest name)."""
    nodes, pairs = cowear_graph(spark, root, min_together)
    labels = connected_components(nodes, pairs, "league")
    sizes = labels.groupBy("league", "label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, ["league", "label"]).select(
        "league", F.col("id").alias("item_name"), F.col("label").alias("component"), "component_size")


def item_cousage_rank(spark: SparkSession, root: str, min_together: int = 20, damping: float = 0.85) -> DataFrame:
    """PageRank of unique items in the weighted co-wear graph of each league."""
    nodes, pairs = cowear_graph(spark, root, min_together)
    both = pairs.unionByName(pairs.select("league", F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    ranks = pagerank(nodes, both, "league", damping=damping)
    position = F.row_number().over(Window.partitionBy("league").orderBy(F.col("rank").desc(), F.col("id").asc()))
    return ranks.select("league", F.col("id").alias("item_name"), "rank", position.cast("int").alias("position"))


def basket_triples(items: Column) -> Column:
    """All triples ``a < b < c`` of a sorted, distinct array."""
    return flat_map(items, lambda a, i: flat_map(
        F.filter(items, lambda _, j: j > i),
        lambda b, j: F.transform(F.filter(F.filter(items, lambda _, k: k > i), lambda _, k: k > j),
                                 lambda c: F.array(a, b, c))))


def frequent_item_sets(spark: SparkSession, root: str, min_support: float = 0.01) -> DataFrame:
    """Sets of two or three unique items contained in at least ``min_support`` of a league's baskets.

    Apriori: only items that are frequent alone can be in a frequent set, and only items of a
    frequent pair can be in a frequent triple, so each basket is pruned before its sets are
    generated. Counts are exact.
    """
    held = materialize(holdings(documents(spark, root)))
    baskets = held.groupBy(*DOC, "character_id").agg(F.collect_set("item_name").alias("items"))
    n = baskets.groupBy("league").agg(F.count(F.lit(1)).alias("_n"))
    singles = held.groupBy("league", "item_name").agg(F.count(F.lit(1)).alias("_c")).join(n, "league").where(
        F.col("_c") >= F.lit(min_support) * F.col("_n")).select("league", "item_name")

    def weighted(allowed: DataFrame) -> DataFrame:
        kept = held.join(allowed, ["league", "item_name"], "left_semi")
        sets = kept.groupBy(*DOC, "character_id").agg(F.array_sort(F.collect_set("item_name")).alias("items"))
        return sets.groupBy("league", "items").agg(F.count(F.lit(1)).alias("_w"))

    pair_rows = weighted(singles).select("league", "_w", F.inline(basket_pairs(F.col("items"))))
    pairs = pair_rows.groupBy("league", "item_a", "item_b").agg(F.sum("_w").alias("baskets")).join(n, "league").where(
        F.col("baskets") >= F.lit(min_support) * F.col("_n"))
    pairs = pairs.select("league", F.array("item_a", "item_b").alias("items"), "baskets", "_n")
    in_pairs = pairs.select("league", F.explode("items").alias("item_name")).distinct()
    triple_rows = weighted(in_pairs).select("league", "_w", F.explode(basket_triples(F.col("items"))).alias("items"))
    triples = triple_rows.groupBy("league", "items").agg(F.sum("_w").alias("baskets")).join(n, "league").where(
        F.col("baskets") >= F.lit(min_support) * F.col("_n"))
    sets = pairs.unionByName(triples.select("league", "items", "baskets", "_n"))
    return sets.select("league", "items", F.size("items").cast("int").alias("size"), "baskets",
                       (F.col("baskets") / F.col("_n")).alias("support"))


# Largest number of holders of one feature that one join key pairs with each other.
BLOCK = 256


def build_features(docs: DataFrame) -> DataFrame:
    """``league, date, character_id, feature``: 'item:' + unique items, 'skill:' + all skills worn."""
    items = resolved_use_rows(docs, "uniqueItemUse", "uniqueItems", {"name": "name"}).select(
        *DOC, "character_id", F.concat(F.lit("item:"), "name").alias("feature"))
    skills = resolved_use_rows(docs, "allSkillUse", "allSkills", {"name": "name"}).select(
        *DOC, "character_id", F.concat(F.lit("skill:"), "name").alias("feature"))
    return items.unionByName(skills).where(F.col("feature").isNotNull()).distinct()


def build_similarity_search(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each character on a league's latest snapshot day, the k most similar other builds.

    Jaccard similarity of feature sets, exact. Intersections come from an inverted index: the
    characters holding a feature are paired by a join on the feature, and pair counts are
    combined map-side. Hot features are salted into blocks (each holder of a block is joined with
    every block), so no task pairs more than ``BLOCK`` x ``BLOCK`` holders. The candidates are the
    characters of one snapshot, so pairs per league are bounded by the roster size squared.
    """
    docs = documents(spark, root)
    latest = docs.groupBy("league").agg(F.max("date").alias("date"))
    feats = materialize(build_features(docs.join(latest, ["league", "date"], "left_semi")))
    sizes = feats.groupBy("league", "character_id").agg(F.count(F.lit(1)).alias("_size"))
    # A feature held by many characters is cut into blocks of at most BLOCK holders; each pair of
    # blocks is its own join key, so a hot feature's pairs are spread over many tasks.
    holders = feats.groupBy("league", "feature").agg(F.count(F.lit(1)).alias("_holders"))
    blocked = feats.join(holders, ["league", "feature"]).withColumn(
        "_blocks", F.greatest(F.lit(1), F.ceil(F.col("_holders") / BLOCK)).cast("int")).withColumn(
        "_block", F.pmod(F.xxhash64("character_id"), F.col("_blocks")).cast("int"))
    a = blocked.select("league", "date", "feature", F.col("character_id").alias("left_id"),
                       F.col("_block").alias("_a"), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_b"))
    b = blocked.select("league", "feature", F.col("character_id").alias("right_id"),
                       F.col("_block").alias("_b"), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_a"))
    shared = a.join(b, ["league", "feature", "_a", "_b"]).where(F.col("left_id") < F.col("right_id")).groupBy(
        "league", "date", "left_id", "right_id").agg(F.count(F.lit(1)).alias("_shared"))
    scored = (shared.join(sizes.select("league", F.col("character_id").alias("left_id"), F.col("_size").alias("_sl")),
                          ["league", "left_id"])
              .join(sizes.select("league", F.col("character_id").alias("right_id"), F.col("_size").alias("_sr")),
                    ["league", "right_id"])
              .select("league", "date", "left_id", "right_id",
                      (F.col("_shared") / (F.col("_sl") + F.col("_sr") - F.col("_shared"))).alias("similarity")))
    directed = scored.select("league", "date", F.col("left_id").alias("character_id"),
                             F.col("right_id").alias("neighbour_id"), "similarity").unionByName(
        scored.select("league", "date", F.col("right_id").alias("character_id"),
                      F.col("left_id").alias("neighbour_id"), "similarity"))
    ranked = top_k(directed.where(F.col("similarity") > 0), ["league", "character_id"],
                   [F.col("similarity").desc(), F.col("neighbour_id").asc()], k)
    return ranked.select("league", "date", "character_id", F.col("rank").cast("int"), "neighbour_id", "similarity")


# DuckDB reference SQL: build features ('item:' and 'skill:' tokens) of every character on each
# league's latest accepted day, decoded independently of the Spark job.
LATEST_BUILD_FEATURES_SQL = "WITH " + HOLDINGS_SQL + "," + use_rows_cte("allSkillUse", "skill_uses") + """,
skill_dictionary AS (
    SELECT league, date, (i - 1) AS index, d[i].name AS name
    FROM (SELECT league, date, d, unnest(generate_series(1, len(d))) AS i
          FROM (SELECT league, date, json_transform(body, '{"allSkills": [{"name": "VARCHAR"}]}').allSkills AS d
                FROM accepted))
),
skills AS (
    SELECT u.league, u.date, r.character_id, 'skill:' || k.name AS feature
    FROM skill_uses u
    JOIN roster r ON r.league = u.league AND r.date = u.date AND r.player_id = u.player_id
    JOIN skill_dictionary k ON k.league = u.league AND k.date = u.date AND k.index = u.key
),
features AS (
    SELECT league, date, character_id, 'item:' || item_name AS feature FROM inventory_uses
    UNION SELECT * FROM skills
)
SELECT DISTINCT league, date, character_id, feature FROM features
WHERE feature IS NOT NULL AND (league, date) IN (SELECT league, max(date) FROM accepted GROUP BY league)"""
