"""The stored character history equals a full build, whatever order its days arrive in."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ladderlake.functions import date_from_key
from ladderlake.plans import history
from ladderlake.plans.star import fct_characters
from ladderlake.sources.landed import read_ladder_files
from tests.compare import assert_same_rows


def test_days_in_any_order_give_the_full_history(spark, tables, tmp_path):
    root, out = f"{tables}/odd", str(tmp_path / "history")
    ladder = read_ladder_files(spark, root)
    days = sorted(r["date"] for r in ladder.select("date").where("date is not null").distinct().collect())
    late = random.Random(4).sample(days, len(days) // 2)
    # The first load lacks half of the days; another day then has its body, made up as a correction, replaced by the right one.
    first = ladder.where(~F.col("date").isin(late)).withColumn("landed_at", F.col("landed_at") - F.expr("INTERVAL 1 DAY"))
    wrong = first.where(F.col("date") == F.lit(min(set(days) - set(late)))).withColumn("body", F.lit("{}"))
    history.load_character_history(first.where(F.col("date") != F.lit(min(set(days) - set(late)))).unionByName(wrong), out)
    for some in (late[:2], late):
        part = ladder.where(~F.col("date").isin(late) | F.col("date").isin(some))
        stored = history.load_character_history(part, out)
    assert assert_same_rows(stored, root, history.CHARACTER_HISTORY_SQL) > 0
    again = history.load_character_history(ladder, out)
    assert assert_same_rows(again, root, history.CHARACTER_HISTORY_SQL) > 0

    facts = fct_characters(spark, root).withColumn("date", date_from_key("date_id")).dropDuplicates(["league", "date", "character_id"])
    known = history.as_of(facts.select("league", "date", "character_id", F.col("class").alias("then")), again)
    assert known.count() == facts.count()
    repeated = fct_characters(spark, root).groupBy("league", "date_id", "character_id").count().where("count > 1").count()
    assert known.where("not then <=> class").count() <= repeated
