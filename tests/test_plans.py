"""Physical plans: built-in expressions only, no all-pairs joins, one shuffle of the documents."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest
from pyspark.sql import functions as F

from ladderlake.plans import approx, landing, marts, prices, staging, star
from ladderlake.sources.landed import accepted_documents, current_lines, read_ladder_files, read_price_lines

FOLDER = "sf0.01"
LAZY_MODULES = [landing, staging, star, marts, prices, approx]


def plan_text(df, executed: bool = False) -> str:
    if executed:
        df.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_decoding_reuses_the_document_partitioning(spark, tables):
    """Staging and the per-day ranking add no exchange beyond the one that picks current landings."""
    root = f"{tables}/{FOLDER}"
    for df in (staging.stage_roster(spark, root), staging.stage_unique_item_use(spark, root),
               star.main_skill_by_day(spark, root)):
        assert plan_text(df).count("Exchange hashpartitioning") == 1


def test_fact_with_two_branches_shuffles_documents_once(spark, tables):
    plan = plan_text(star.fct_characters(spark, f"{tables}/{FOLDER}"), executed=True)
    final = plan.split("isFinalPlan=true")[-1].split("== Initial Plan ==")[0]
    lines = final.splitlines()
    assert sum("REPARTITION_BY_COL" in ln and "ReusedExchange" not in ln for ln in lines) == 1
    assert any("ReusedExchange" in ln for ln in lines)


def test_a_characters_key_is_worked_out_once_for_all_its_items(spark, tables):
    plan = plan_text(star.item_uses_from(staging.documents(spark, f"{tables}/{FOLDER}")))
    expanded, by_document = plan.split("Generate", 1)
    assert "md5" in by_document and "md5" not in expanded


def test_current_rows_of_a_month_lie_together_after_one_shuffle(spark, tables):
    root = f"{tables}/{FOLDER}"
    lines, ladder = read_price_lines(spark, root), read_ladder_files(spark, root)
    for build in (lambda **how: current_lines(lines, **how), lambda **how: accepted_documents(ladder, **how)):
        together = build(by_month=True)
        assert plan_text(together).count("Exchange hashpartitioning") == 1
        assert together.exceptAll(build()).isEmpty() and build().exceptAll(together).isEmpty()
        month = F.trunc("date", "MM").alias("month")
        assert together.select("league", month, F.spark_partition_id()).distinct().count() == together.select("league", month).distinct().count()


def test_wearers_are_counted_in_tasks_of_bounded_size(spark, tables, monkeypatch):
    root = f"{tables}/{FOLDER}"
    monkeypatch.setattr(marts, "DOCUMENTS_A_TASK", 2)
    tasks = read_ladder_files(spark, root).count() // 2 + 1
    assert tasks > 1
    plan = plan_text(marts.item_share_by_class(spark, root))
    assert f", {tasks}), REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan


def test_day_filter_runs_before_parsing(spark, tables):
    ladder = read_ladder_files(spark, f"{tables}/{FOLDER}").where(F.col("date") > F.lit("2024-01-05").cast("date"))
    plan = plan_text(staging.roster_rows(accepted_documents(ladder)))
    scan_side = plan.split("Exchange hashpartitioning")[1]
    assert ("2024-01-05" in scan_side or "2024-01-06" in scan_side) and "FileScan" in scan_side
    assert "from_json" not in scan_side
