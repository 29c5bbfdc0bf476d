"""Approximate aggregates for histories too large for exact distinct counts or quantiles.

Both sketches merge map-side: HyperLogLog for distinct counts and the Greenwald-Khanna summary
behind ``percentile_approx``, so no group's values are ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.functions import date_key
from ladderlake.plans.landing import land_price_feeds
from ladderlake.plans.marts import attribute_values
from ladderlake.plans.staging import documents, resolved_use_rows
from ladderlake.plans.star import fct_characters

# Registers of the distinct-count sketch as a power of two (its relative standard deviation is below
# 0.01), and the quantile sketch's accuracy (its rank error is at most n / accuracy).
DISTINCT_REGISTERS = 14
QUANTILE_ACCURACY = 10_000


def approx_item_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct wearers of each unique item per league and day."""
    # A sketch counts a repeated wearer once, so the rows needn't be made distinct first. It grows with
    # its wearers, as most items have few: one with all registers from the start takes 13 KB an item and day.
    held = resolved_use_rows(documents(spark, root), "uniqueItemUse", "uniqueItems", {"item_name": "name"})
    return held.groupBy("league", "date", "item_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("character_id", DISTINCT_REGISTERS)).cast("double").alias("users_estimate")
    ).select("league", date_key("date").alias("date_id"), "item_name", "users_estimate")


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile chaos price per league, feed and day."""
    lines = land_price_feeds(spark, root).where(F.col("chaosvalue").isNotNull())
    q = lines.groupBy("league", "feed", "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("chaosvalue", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select("league", "feed", "date", "n", F.col("_q")[0].alias("q10"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q90"))


def approx_attribute_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of level, life, energy shield and damage per league and class."""
    values = attribute_values(fct_characters(spark, root))
    q = values.groupBy("league", "class", "attribute").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select("league", "class", "attribute", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"))
