"""Item recommendations: unique items that characters like this one wear, and it does not."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.operators.joins import materialize
from ladderlake.operators.numbering import number_rows
from ladderlake.plans.staging import documents
from ladderlake.plans.star import item_uses_from


def _product(a: str, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x * y).cast("double")), F.lit(0.0), lambda total, x: total + x)


def recommend_from(worn: DataFrame, k: int = 5, rank: int = 16, iterations: int = 10, reg_param: float = 0.1, alpha: float = 10.0) -> DataFrame:
    """The ``k`` items with the highest score for each character among those of its league that it doesn't wear.

    ``worn``: ``league, character_id, item_name, days``, one row for each item a character wore.
    Matrix factorisation for implicit feedback gives each character and item a short vector; the
    more days, the surer the evidence. Leagues share neither characters nor items here, so one fit
    is a model of its own for each. A league's items, a few hundred, are compared with each
    character inside its row, so no table of pairs arises. Fewer than ``k`` items left give fewer rows.
    """
    characters = number_rows(worn.select("league", "character_id").distinct(), "user")
    items = number_rows(worn.select("league", "item_name").distinct(), "item")
    ratings = materialize(worn.join(characters, ["league", "character_id"]).join(items, ["league", "item_name"]).select(
        "user", "item", F.col("days").cast("float").alias("days")))
    if ratings.isEmpty():
        return worn.select("league", "character_id", F.lit(0).alias("rank"), "item_name", F.lit(0.0).alias("score"))
    model = ALS(userCol="user", itemCol="item", ratingCol="days", implicitPrefs=True, rank=rank, maxIter=iterations, regParam=reg_param,
                alpha=alpha, seed=7).fit(ratings)
    # ``worn`` already counts once for each item, so its names make a character's set.
    own = worn.groupBy("league", "character_id").agg(F.collect_set("item_name").alias("own"))
    choice = items.join(model.itemFactors, F.col("item") == F.col("id")).groupBy("league").agg(
        F.collect_list(F.struct("item_name", "features")).alias("choice"))
    users = characters.join(model.userFactors, F.col("user") == F.col("id")).select("league", "character_id", "features")
    open_items = F.filter("choice", lambda item: ~F.array_contains("own", item["item_name"]))
    scored = F.transform(open_items, lambda item: F.struct((-_product("features", item["features"])).alias("below"), item["item_name"].alias("item_name")))
    best = users.join(own, ["league", "character_id"]).join(choice, "league").select(
        "league", "character_id", F.posexplode(F.slice(F.array_sort(scored), 1, k)).alias("at", "found"))
    return best.select("league", "character_id", (F.col("at") + 1).alias("rank"), "found.item_name", (-F.col("found.below")).alias("score"))


def recommend_items(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Recommend unique items to every character of every league, from all days on its leaderboard."""
    uses = item_uses_from(documents(spark, root)).where(F.col("item_name").isNotNull())
    return recommend_from(materialize(uses.groupBy("league", "character_id", "item_name").agg(F.count_distinct("date").alias("days"))), k)
