"""Approximate nearest neighbours by a forest of random-projection trees.

The trees are small and fitted on a sample; every vector is then put into its leaf of each tree.
A query visits the most promising leaves of all trees, and its products with all vectors there
are computed exactly. Leaves, cut into tiles, are the units that Spark distributes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderlake.operators.joins import materialize
from ladderlake.session import table_path

#: Most vectors or queries in a tile.
TILE = 4096


@dataclass
class ProjectionForest:
    """Full binary trees of random planes; all trees' leaves are numbered through.

    Inner products rank as angles do once each vector gets one more coordinate that brings it to
    the length of the longest; queries get 0 there.
    """

    planes: np.ndarray  # tree, node, coordinate
    cuts: np.ndarray  # tree, node
    longest: float
    held: np.ndarray  # sampled vectors in each leaf
    visits: int = 1

    @property
    def depth(self) -> int:
        return self.cuts.shape[1].bit_length() - 1

    def _level(self, vectors: np.ndarray) -> np.ndarray:
        short = np.maximum(0, self.longest**2 - (vectors**2).sum(1))
        return np.column_stack([vectors, np.sqrt(short)])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        vectors, out = self._level(vectors), []
        for tree, (planes, cuts) in enumerate(zip(self.planes, self.cuts, strict=True)):
            node = np.ones(len(vectors), np.int64)
            for _ in range(self.depth):
                node = 2 * node + ((vectors * planes[node]).sum(1) > cuts[node])
            out.append(node - (1 << self.depth) + (tree << self.depth))
        return np.column_stack(out)

    def ranked(self, queries: np.ndarray) -> np.ndarray:
        """All leaves in the order in which one priority queue shared by the trees gives them.

        A branch's priority is the least margin by which the query lies on its side of the planes above.
        """
        queries, out = np.column_stack([queries, np.zeros(len(queries))]), []
        for planes, cuts in zip(self.planes, self.cuts, strict=True):
            margin = queries @ planes.T - cuts
            best = np.full((len(queries), 2 << self.depth), np.inf)
            for node in range(1, 1 << self.depth):
                best[:, 2 * node] = np.minimum(best[:, node], -margin[:, node])
                best[:, 2 * node + 1] = np.minimum(best[:, node], margin[:, node])
            out.append(best[:, 1 << self.depth :])
        return np.argsort(-np.hstack(out), axis=1, kind="stable")

    def visited(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """The leaves each query visits: ``visits``, or more if these may hold too few vectors."""
        order = self.ranked(queries)
        # A vector is in one leaf of each tree, so this many places hold k others and the query itself.
        enough = (self.held[order].cumsum(1) < (k + 1) * len(self.planes)).sum(1) + 1
        return [leaves[: max(self.visits, n)] for leaves, n in zip(order, enough, strict=True)]


def fit_forest(sample: np.ndarray, longest: float, k: int, recall: float, trees: int, leaf_rows: int, seed: int) -> ProjectionForest:
    """Split the sample at medians along random directions; choose how many leaves to visit.

    That number is the least with which the sample's own vectors find the share ``recall`` of their
    ``k`` nearest in the sample. In a larger table the nearest are nearer and found more easily.
    """
    random = np.random.default_rng(seed)
    depth = max(0, int(np.log2(max(1, len(sample) / leaf_rows))))
    planes = random.standard_normal((trees, 1 << depth, sample.shape[1] + 1))
    forest = ProjectionForest(planes, np.zeros((trees, 1 << depth)), longest, np.zeros(trees << depth, np.int64))
    level = forest._level(sample)
    for tree in range(trees):
        node = np.ones(len(sample), np.int64)
        for at in range(1, 1 << depth):
            here = np.flatnonzero(node == at)
            along = level[here] @ planes[tree, at]
            forest.cuts[tree, at] = np.median(along) if len(here) else 0.0
            node[here] = 2 * at + (along > forest.cuts[tree, at])
    leaves = forest.leaves(sample)
    forest.held = np.bincount(leaves.ravel(), minlength=trees << depth)

    asked = np.arange(min(256, len(sample)))
    products = sample[asked] @ sample.T
    products[asked, asked] = -np.inf
    nearest = np.argsort(-products, axis=1)[:, : min(k, len(sample) - 1)]
    place = np.argsort(forest.ranked(sample[asked]), axis=1)  # of each leaf in the query's order
    found_at = np.sort(np.min([np.take_along_axis(place, leaves[nearest, tree], 1) for tree in range(trees)], axis=0).ravel())
    if len(found_at):
        forest.visits = int(found_at[min(len(found_at) - 1, int(np.ceil(recall * len(found_at))))]) + 1
    return forest


def usable(vector: Column) -> Column:
    """Vectors that can be compared: with numbers only, not all of them 0."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def _nearest_in_tile(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` largest products with the tile's vectors; ties go to the smaller id."""
    if queries.empty or vectors.empty:
        return pd.DataFrame(columns=["query_id", "found", "scores"], dtype=object)
    x, ids = np.stack(vectors["vector"]).astype(np.float64), vectors["id"].to_numpy()
    rows = []
    for first in range(0, len(queries), 512):
        part = queries.iloc[first : first + 512]
        asked = np.stack(part["vector"]).astype(np.float64)
        products = asked @ x.T
        products[part["id"].to_numpy()[:, None] == ids] = -np.inf
        edge = np.partition(products, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -np.inf)
        for query, vector, row, least in zip(part["id"], asked, products, edge, strict=True):
            # Matrix products may round equal vectors differently, so those near the edge are computed again alone.
            near = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least))) & (row > -np.inf)) if least > -np.inf else np.flatnonzero(row > -np.inf)
            exact = (x[near] * vector).sum(1)
            best = np.lexsort((ids[near], -exact))[:k]
            rows.append((query, ids[near][best], exact[best]))
    return pd.DataFrame(rows, columns=["query_id", "found", "scores"], dtype=object)


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
                       recall: float = 0.95, trees: int = 4, leaf_rows: int = 256, sample_rows: int = 8192, seed: int = 1) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query: ``query_id, rank, <id_col>, score``.

    Queries are the rows where ``is_query`` holds, and all rows but the query's own are candidates.
    ``id_col`` is an integer. Scores are exact and in double precision; ties go to the smaller id.
    The forest is fitted on ``sample_rows`` rows, the first by hash, and holds every row; how many
    leaves a query visits is set so that the share ``recall`` of the nearest are found (see
    ``fit_forest``).

    Vectors that are null or zero, hold a null or non-finite number, or have another length than
    most take no part, nor do rows without an id. Rows with the same id are one candidate, with
    its best score. An empty table gives no rows.

    Large leaves are cut into tiles of vectors and of queries, so that many equal vectors don't
    meet in one task.
    """
    named = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    named = named.where(F.col("id").isNotNull() & usable(F.col("vector")))
    kinds = named.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("square"))
    usual = kinds.orderBy(F.desc("n"), "length").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    named = named.where(F.size("vector") == usual["length"])
    sample = named.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toPandas()["vector"]
    forest = fit_forest(np.stack(sample), usual["square"] ** 0.5, k, recall, trees, leaf_rows, seed)

    @F.pandas_udf("array<int>")
    def leaves(column: pd.Series) -> pd.Series:
        return pd.Series(list(forest.leaves(np.stack(column)).astype(np.int32)))

    @F.pandas_udf("array<int>")
    def visited(column: pd.Series) -> pd.Series:
        return pd.Series([v.astype(np.int32) for v in forest.visited(np.stack(column), k)])

    stored = materialize(named.select("id", "vector", F.explode(leaves("vector")).alias("leaf")))
    asked = materialize(named.where("asks").select("id", "vector", F.explode(visited("vector")).alias("leaf")))

    def tiles(rows: DataFrame) -> Column:
        """How many tiles each leaf's rows make."""
        parts = np.ones(trees << forest.depth, int)
        for row in rows.groupBy("leaf").count().collect():  # a row for each leaf of the forest
            parts[row["leaf"]] = -(-row["count"] // TILE)
        return F.element_at(F.array(*map(F.lit, parts.tolist())), F.col("leaf") + 1)

    vector_tiles, query_tiles = tiles(stored), tiles(asked)
    own, every = (lambda n: F.pmod(F.xxhash64("id"), n).cast("int")), (lambda n: F.explode(F.sequence(F.lit(0), n - 1)))
    stored = stored.withColumn("a", own(vector_tiles)).withColumn("b", every(query_tiles))
    asked = asked.withColumn("b", own(query_tiles)).withColumn("a", every(vector_tiles))
    found = asked.groupBy("leaf", "a", "b").cogroup(stored.groupBy("leaf", "a", "b")).applyInPandas(
        lambda q, v: _nearest_in_tile(q, v, k), "query_id long, found array<long>, scores array<double>")
    pairs = found.select("query_id", F.explode(F.arrays_zip("found", "scores")).alias("pair")).groupBy(
        "query_id", F.col("pair.found").alias(id_col)).agg(F.max("pair.scores").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(spark.read.parquet(table_path(root, "embeddings")), F.col("vec_id") % 20 == 0)
