"""Iterative graph algorithms over DataFrames, one independent graph per group key.

Both algorithms keep vertices and edges as DataFrames and iterate joins and aggregations until a
fixed point. Lineage is cut with reliable checkpoints (to the shared checkpoint folder), so an
executor lost mid-way costs one iteration, not the whole history.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.operators.joins import materialize

# Convergence is tested every few iterations, as each test is a separate job.
CHECK_EVERY = 5


def connected_components(vertices: DataFrame, edges: DataFrame, group: str) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component, within its group.

    ``vertices``: ``group, id``; ``edges``: ``group, src, dst`` (undirected). Min-label
    propagation: each round a vertex takes the smallest label among itself and its neighbours;
    it stops when no label changes (at most the component diameter in rounds).
    """
    both = materialize(edges.select(group, "src", "dst").unionByName(
        edges.select(group, F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    labels = materialize(vertices.select(group, "id", F.col("id").alias("label")))
    while True:
        offered = both.join(labels.select(group, F.col("id").alias("src"), "label"), [group, "src"]).select(
            group, F.col("dst").alias("id"), "label")
        updated = labels.unionByName(offered).groupBy(group, "id").agg(F.min("label").alias("label"))
        updated = materialize(updated)
        changed = updated.join(labels.withColumnRenamed("label", "_old"), [group, "id"]).where(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = updated
        if changed == 0:
            break
    return labels


def pagerank(vertices: DataFrame, edges: DataFrame, group: str, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """Weighted PageRank of each group's graph: ``group, id, rank`` summing to 1 per group.

    ``edges``: ``group, src, dst, weight`` (directed; give both directions for an undirected
    graph). A vertex without out-edges spreads its rank evenly over the group. Iterates until
    the largest change of any rank is below ``tol``.
    """
    n = vertices.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    out_weight = edges.groupBy(group, "src").agg(F.sum("weight").alias("_w"))
    norm = materialize(edges.join(out_weight, [group, "src"]).select(
        group, "src", "dst", (F.col("weight") / F.col("_w")).alias("_share")))
    base = materialize(vertices.select(group, "id").join(n, group).join(
        out_weight.select(group, F.col("src").alias("id"), F.lit(True).alias("_has_out")), [group, "id"], "left"))
    # Any start converges to the same fixed point; half uniform, half weighted degree is close to
    # it for an undirected graph, which saves iterations.
    degree = base.join(out_weight.select(group, F.col("src").alias("id"), "_w"), [group, "id"], "left")
    total = F.sum(F.coalesce("_w", F.lit(0.0))).over(Window.partitionBy(group))
    start = F.lit(0.5) / F.col("_n") + F.when(total > 0, F.lit(0.5) * F.coalesce("_w", F.lit(0.0)) / total).otherwise(
        F.lit(0.5) / F.col("_n"))
    ranks = materialize(degree.select(group, "id", "_n", "_has_out", start.alias("rank")))

    def step(current: DataFrame) -> DataFrame:
        flow = norm.join(current.select(group, F.col("id").alias("src"), "rank"), [group, "src"]).groupBy(
            group, F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("_share")).alias("_in"))
        dangling = current.where(F.col("_has_out").isNull()).groupBy(group).agg(F.sum("rank").alias("_d"))
        return (current.select(group, "id", "_n", "_has_out", F.col("rank").alias("_old"))
                .join(flow, [group, "id"], "left").join(dangling, group, "left")
                .select(group, "id", "_n", "_has_out", "_old",
                        ((1 - damping) / F.col("_n") + damping * (
                            F.coalesce("_in", F.lit(0.0)) + F.coalesce("_d", F.lit(0.0)) / F.col("_n"))).alias("rank")))

    for i in count(1):
        new = materialize(step(ranks))
        ranks = new.drop("_old")
        if i % CHECK_EVERY == 0:
            delta = new.agg(F.max(F.abs(F.col("rank") - F.col("_old")))).first()[0]
            if delta is None or delta < tol:
                break
    return ranks.select(group, "id", "rank")
