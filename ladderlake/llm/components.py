"""Connected components by repeated contraction of a graph's edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.operators.joins import materialize


def component_labels(edges: DataFrame) -> DataFrame:
    """``id, label`` for each vertex of ``edges`` (``src, dst``): the smallest id of its component.

    In each round every vertex joins the smallest of its neighbours and itself, and edges move
    along. That leaves at most half of the vertices that still have edges, and joins a star at
    once. It ends when no edge is left; no round needs a vertex's neighbours in one place.
    """
    edges, steps = materialize(edges.select("src", "dst").where("src != dst").distinct()), []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        step = materialize(both.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("to")).select("id", F.least("id", "to").alias("to")))
        steps.append(step)
        moved = edges.join(step.select(F.col("id").alias("src"), F.col("to").alias("a")), "src").join(
            step.select(F.col("id").alias("dst"), F.col("to").alias("b")), "dst")
        edges = materialize(moved.where("a != b").select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct())
    if not steps:
        return edges.select(F.col("src").alias("id"), F.col("dst").alias("label"))
    # Vertices without edges in a later round have arrived.
    labels = steps[0].withColumnRenamed("to", "label")
    for step in steps[1:]:
        labels = labels.join(step.select(F.col("id").alias("label"), "to"), "label", "left").select(
            "id", F.coalesce("to", "label").alias("label"))
    return materialize(labels)
