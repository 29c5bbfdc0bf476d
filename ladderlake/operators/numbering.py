"""Consecutive numbers for the rows of a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.operators.joins import materialize


def number_rows(rows: DataFrame, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2 and so on in the order of all columns; the numbers fit an ``int`` for 2 billion rows.

    Rows are sorted over all partitions and counted in each, so only one count per partition meets
    in one task. Stored, as numbers must not change between uses.
    """
    ordered = rows.repartitionByRange(*rows.columns).sortWithinPartitions(*rows.columns)
    spread = materialize(ordered.withColumn("_row", F.monotonically_increasing_id()))  # the partition's number, then 33 bits
    part = F.shiftright("_row", 33)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spread.groupBy(part.alias("_part")).agg(F.min("_row").alias("_first"), F.count("*").alias("_n")).withColumn(
        "_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return spread.join(parts, part == F.col("_part")).select(
        *rows.columns, (F.col("_row") - F.col("_first") + F.col("_before")).cast("int").alias(name))
