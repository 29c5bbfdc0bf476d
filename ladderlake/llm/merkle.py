"""Merkle manifest: digests that prove which documents a dataset holds, and show any change.

Each document's digest is a leaf. The leaves of a group form a tree, and the groups' roots form the
tree of the dataset. A block of consecutive nodes keeps a level of its tree as one string of
hexadecimal digests: substrings of a fixed width are hashed to parents, and what stands beside a
node in its run are its siblings. The blocks' own roots are the leaves of the next, smaller layer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.operators.joins import materialize

#: Hexadecimal digits of a digest.
WIDTH = 64
#: Levels that a block holds; with 8 children a node, it has 512 leaves.
LEVELS = 3


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a record: each value as its length in bytes, a colon and its text; ``-`` for null."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)).cast("binary"), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings ``left, right`` on each level."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]).cast("binary"), 256))


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``position``, from 0 in each group, and ``total``, the group's rows.

    Rows are sorted over all partitions and counted in each, so that no task needs a whole group.
    """
    spread = materialize(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn(
        "_row", F.monotonically_increasing_id()))  # the partition's number, then 33 bits for the row in it
    part = F.shiftright("_row", 33)
    parts = spread.groupBy(group, part.alias("_part")).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col(group).alias("_group"), "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("_n").over(Window.partitionBy(group)).alias("total"))
    return spread.join(parts, spread[group].eqNullSafe(parts["_group"]) & (part == parts["_part"])).withColumn(
        "position", F.col("_row") + F.col("_shift")).drop("_row", "_group", "_part", "_shift")


def _blocks(nodes: DataFrame, fanout: int) -> DataFrame:
    """``block, total, members, level0..level3`` from ``group, position, total, node, id``.

    A level whose group has one node left is repeated, as nothing is hashed there.
    """
    block = F.struct("group", F.floor(F.col("position") / fanout**LEVELS).alias("number"))
    members = F.sort_array(F.collect_list(F.struct("position", "node", "id")))
    blocks = nodes.groupBy(block.alias("block"), "total").agg(members.alias("members")).withColumn(
        "level0", F.array_join(F.transform("members", lambda m: m["node"]), ""))
    for k in range(LEVELS):
        level = F.col(f"level{k}")
        blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("total") > fanout**k, _parents(level, fanout * WIDTH)).otherwise(level))
    return materialize(blocks)


def _parents(level: Column, run: int) -> Column:
    """The digests of a level's runs of ``run`` digits, again as one string."""
    starts = F.sequence(F.lit(1), F.length(level), F.lit(run))
    return F.array_join(F.transform(starts, lambda start: F.sha2(F.substring(level, start, F.lit(run)).cast("binary"), 256)), "")


def _layers(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The layers of blocks that lead to one node for each group, and these nodes: ``group, id, node``."""
    layers, size = [], fanout**LEVELS
    most = nodes.agg(F.max("total")).first()[0] or 0
    while True:
        layers.append(_blocks(nodes, fanout))
        nodes = layers[-1].select("block.group", F.col("block.number").alias("position"), F.ceil(F.col("total") / size).alias("total"),
                                  F.col(f"level{LEVELS}").alias("node"), F.col("block").alias("id"))
        most = -(-most // size)
        if most <= 1:
            return layers, nodes.select("group", "id", "node")


def _descend(blocks: DataFrame, above: DataFrame, fanout: int) -> DataFrame:
    """The blocks' members, each with what ``above`` says of its block, and ``path`` made longer by the siblings in the block."""
    above = above.drop("node").withColumnRenamed("id", "block")
    rows = blocks.join(above, "block").select("*", F.posexplode("members").alias("_at", "_member"))
    beside = []
    for k in range(LEVELS):
        at = F.floor(F.col("_at") / fanout**k).cast("int")
        place = at % fanout
        left = F.substring(f"level{k}", (at - place) * WIDTH + 1, place * WIDTH)
        right = F.substring(f"level{k}", (at + 1) * WIDTH + 1, (fanout - 1 - place) * WIDTH)
        beside.append(F.when(F.col("total") > fanout**k, F.struct(left.alias("left"), right.alias("right"))))
    path = F.concat(F.filter(F.array(*beside), lambda x: x.isNotNull()), "path")
    return rows.select("_member.id", "_member.node", path.alias("path"), *(c for c in above.columns if c not in ("block", "path")))


def build_manifest(docs: DataFrame, id_col: str = "doc_id", group_col: str = "lang",
                   columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), fanout: int = 8) -> DataFrame:
    """A row per document: ``id_col``, ``leaf``, ``subroot`` (its group's), ``root`` and ``path``.

    The leaf is the digest of ``columns`` (see ``record_digest``), whatever other columns there are.
    In a group, leaves ascend by id; as long as several nodes remain, every ``fanout`` consecutive
    ones become their parent, the last run also if it is shorter. The groups' roots, in order and
    null first, form the tree above in the same way. ``path`` holds the siblings on each level from
    the leaf to the root, as texts ``left`` and ``right`` of the node: with them ``fold_path`` gets from the leaf to the root.

    Null ids come first, null values have leaves like any other, and repeated rows are leaves of
    their own. An empty table gives no rows.
    """
    leaves = materialize(docs.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), record_digest(*map(F.col, columns)).alias("node")))
    layers, subroots = _layers(number_rows(leaves, "group", ["id", "node"]), fanout)
    # All groups' roots make one group, in the order of the groups.
    together = subroots.select(F.lit(None).cast(docs.schema[group_col].dataType).alias("group"), F.col("group").alias("name"), "id", "node")
    top, root = _layers(number_rows(together, "group", ["name"]).drop("name"), fanout)

    known = root.select("id", F.col("node").alias("root"), F.array().cast("array<struct<left string, right string>>").alias("path"))
    for blocks in reversed(top):
        known = _descend(blocks, known, fanout)
    known = known.withColumn("subroot", F.col("node"))
    for blocks in reversed(layers):
        known = _descend(blocks, known, fanout)
    return known.select(F.col("id").alias(id_col), F.col("node").alias("leaf"), "subroot", "root", "path")


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings in a path: a short proof that two manifests agree on it."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "").cast("binary"), 256)


def verify_documents(manifest: DataFrame, docs: DataFrame, id_col: str = "doc_id",
                     columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")) -> DataFrame:
    """Check a copy of the documents against a manifest: adds ``folded_root`` and ``verified``.

    ``folded_root`` is the root that follows from the copy's document and the manifest's siblings;
    it equals the root only if nothing has changed. Documents that the copy lacks have none and
    aren't verified. If the copy has different rows with one id, each is checked.
    """
    found = docs.select(F.col(id_col).alias("_id"), record_digest(*map(F.col, columns)).alias("_leaf")).distinct()
    folded = manifest.join(found, manifest[id_col].eqNullSafe(found["_id"]), "left").withColumn(
        "folded_root", F.when(F.col("_leaf").isNotNull(), fold_path(F.col("_leaf"), F.col("path"))))
    return folded.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("_id", "_leaf")
