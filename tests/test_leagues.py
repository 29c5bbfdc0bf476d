"""Jobs that answer per league give each league the rows that it gets alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ladderlake.plans import graphs, marts, prices, star
from tests.compare import assert_equal_rows

FOLDER = "sf0.001"
OTHER = "Other League"
TABLES = ["ladder_files", "price_lines", "currency_lines"]
QUERIES = [
    star.main_skill_by_day, star.fct_characters, star.fct_global_prices, marts.item_popularity, marts.keystone_popularity,
    marts.class_overview, marts.attribute_quartiles, marts.ladder_churn, marts.ladder_stints, marts.character_progression,
    marts.main_skill_switches, marts.item_cooccurrence_pairs, prices.price_trend, prices.prices_in_divines, prices.price_moving_average,
    prices.top_price_movers, prices.inventory_value, prices.currency_flip_margins, prices.market_price_index, graphs.item_cousage_components,
]


@pytest.fixture(scope="module")
def folders(spark, tables, tmp_path_factory):
    """The test tables, a made-up league with its documents a day later and its prices doubled, and both together."""
    top = tmp_path_factory.mktemp("leagues")
    for name in TABLES:
        first = spark.read.parquet(f"{tables}/{FOLDER}/{name}.parquet")
        day = F.substring("file_name", -15, 10).try_cast("date")
        moved = F.concat(F.expr("substring(file_name, 1, length(file_name) - 15)"), F.date_add(day, 1).cast("string"), F.lit(".json"))
        other = first.where(day.isNotNull()).withColumns({
            "league": F.lit(OTHER), "file_name": F.regexp_replace(moved, "^([^/]+)/[^/]+/", "$1/OTHER/")})
        if name == "price_lines":
            other = other.withColumn("chaosValue", F.col("chaosValue") * 2)
        for folder, rows in (("first", first), ("other", other), ("both", first.unionByName(other))):
            rows.write.parquet(f"{top}/{folder}/{name}.parquet")
    return top


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_leagues_together_equal_leagues_alone(spark, folders, query):
    together = query(spark, f"{folders}/both").collect()
    alone = [row for folder in ("first", "other") for row in query(spark, f"{folders}/{folder}").collect()]
    assert_equal_rows(together, alone)
