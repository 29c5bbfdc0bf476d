"""Exact percentiles without gathering any group in one task.

The values are counted per (group, value), range-partitioned by (group, value) so that a large
group spreads over many partitions, and ranked in two levels: a running count inside each
partition slice of a group, plus the counts of the group's earlier slices. The values at the
ranks around each target position ``q * (n - 1)`` are then picked with an equi-join on the
group and interpolated linearly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.operators.joins import materialize


def exact_percentiles(df: DataFrame, groups: list[str], value: str, probabilities: dict[str, float]) -> DataFrame:
    """Linear-interpolation percentiles of ``value`` per group: one column per name in ``probabilities``.

    Null values are ignored; groups without values give no row; a null group key is a group of
    its own. Equals ``percentile`` (and SQL ``quantile_cont``) for every group, but no task holds
    more than one partition of values.
    """
    g = "_g"
    keyed = df.where(F.col(value).isNotNull()).select(F.struct(*groups).alias(g), F.col(value).alias("_v"))
    counts = keyed.groupBy(g, "_v").agg(F.count(F.lit(1)).alias("_c"))
    # Stored, as both uses below must see the same partition numbers.
    ranged = materialize(counts.repartitionByRange(g, "_v").withColumn("_part", F.spark_partition_id()))
    in_slice = Window.partitionBy("_part", g).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_upto", F.sum("_c").over(in_slice))
    slices = local.groupBy("_part", g).agg(F.sum("_c").alias("_slice"))
    earlier = Window.partitionBy(g).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_slice").over(earlier), F.lit(0))).withColumn(
        "_n", F.sum("_slice").over(Window.partitionBy(g)))
    ranked = local.join(offsets.select("_part", g, "_offset", "_n"), ["_part", g]).select(
        g, "_v", (F.col("_offset") + F.col("_upto") - F.col("_c")).alias("_first"),
        (F.col("_offset") + F.col("_upto")).alias("_after"))
    sizes = offsets.groupBy(g).agg(F.first("_n").alias("_n"))
    targets = sizes.select(g, F.explode(F.array(*[
        F.struct(F.lit(name).alias("_q"), (F.lit(p) * (F.col("_n") - 1)).alias("_pos"))
        for name, p in probabilities.items()])).alias("_t")).select(g, "_t._q", "_t._pos")
    wanted = targets.select(g, "_q", "_pos", F.explode(F.array(
        F.struct(F.lit("lo").alias("_side"), F.floor("_pos").alias("_rank")),
        F.struct(F.lit("hi").alias("_side"), F.ceil("_pos").alias("_rank")))).alias("_w")).select(
        g, "_q", "_pos", "_w._side", "_w._rank")
    hits = ranked.join(wanted, g).where(
        (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_after")))
    picked = hits.groupBy(g, "_q", "_pos").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_v"))).alias("_hi"))
    interpolated = picked.select(g, "_q", (F.col("_lo") + (F.col("_pos") - F.floor("_pos")) * (
        F.col("_hi") - F.col("_lo"))).alias("_x"))
    wide = interpolated.groupBy(g).pivot("_q", list(probabilities)).agg(F.first("_x"))
    return wide.select(*[F.col(f"{g}.{c}").alias(c) for c in groups], *probabilities)
