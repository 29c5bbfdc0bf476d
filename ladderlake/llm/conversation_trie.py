"""Conversation prefix trie: how much conversations share from their first turn on.

Each distinct sequence of first turns is a node. Totals move from the leaves to the root by
time-forward processing: nodes are sorted by falling depth, and each sends its totals through a
priority queue to its parent, which comes later in that order. Subtrees with few conversations are
shards and are processed side by side; then their roots' totals move on through the few nodes above.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from hashlib import blake2b, sha256
from heapq import heappop, heappush, heapreplace
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.mixing import count_words
from ladderlake.operators.joins import materialize

ROOT = bytes(16)
#: Most nodes above all shards. A shard's share of all turns is at most 1 in this number, for each level of its tree.
UPPER_NODES = 4096
#: Ids whose text is put together before it is hashed in order.
ID_BLOCK = 1024


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``most`` of them in memory.

    What is more waits in sorted runs, in files without a name that end with the task.
    """

    def __init__(self, most: int = 1 << 18):
        self.most, self.here, self.runs, self.spilled = most, [], [], 0

    def push(self, item: tuple) -> None:
        heappush(self.here, item)
        if len(self.here) > self.most:
            file = TemporaryFile()
            for one in sorted(self.here):
                pickle.dump(one, file)
            file.seek(0)
            self.here, self.spilled = [], self.spilled + 1
            heappush(self.runs, (pickle.load(file), self.spilled, file))

    def first(self) -> tuple | None:
        """The smallest tuple, which stays in the queue."""
        if self.runs and (not self.here or self.runs[0][0] < self.here[0]):
            return self.runs[0][0]
        return self.here[0] if self.here else None

    def pop(self) -> tuple:
        if not self.runs or (self.here and self.here[0] <= self.runs[0][0]):
            return heappop(self.here)
        item, run, file = self.runs[0]
        try:
            heapreplace(self.runs, (pickle.load(file), run, file))
        except EOFError:
            heappop(self.runs)
            file.close()
        return item


def number_steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv, depth, node, parent, words, ends``: a row for each conversation and each node on its path.

    ``turns``: ``conv, turn, role, text``; ``conversations``: ``conv``. A node's id is a hash of all
    turns up to it. A conversation's turns are read in order and one by one.
    """
    # Lengths keep a role's end from being read as the text's start.
    code = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")))
    coded = turns.select("conv", "turn", code.alias("code"), count_words(F.col("text")).alias("words"))
    rows = coded.unionByName(conversations.select("conv"), allowMissingColumns=True)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for conv, code, words in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if code is None:  # the conversation's own row, which comes first
                    step = [conv, 0, ROOT, None, 0, True]
                else:
                    step = [conv, last[1] + 1, blake2b(last[2] + code, digest_size=16).digest(), last[2], words, True]
                    last[5] = False
                if last:
                    out.append(last)
                last = step
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names=names)
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(last, kinds, strict=True)], names=names)

    names, kinds = ["conv", "depth", "node", "parent", "words", "ends"], [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    ordered = rows.repartition("conv").sortWithinPartitions("conv", F.col("code").isNotNull(), F.col("turn").asc_nulls_first(), "code")
    return ordered.select("conv", "code", "words").mapInArrow(follow, "conv long, depth long, node binary, parent binary, words long, ends boolean")


def pass_totals_up(nodes: DataFrame) -> DataFrame:
    """Add up ``n_children``, ``n_leaves`` and ``saved`` over the subtrees of each ``shard``.

    ``nodes`` has these three columns with what arrives from other shards, or 0, and ``own``, what
    a node itself adds to ``saved``. A shard is named after its top node.
    """
    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue()
        for batch in batches:
            totals = []
            for shard, depth, node, parent, own, children, leaves, saved in zip(*(batch[c].to_pylist() for c in read), strict=True):
                saved += own
                while (message := queue.first()) and message[:2] == (-depth, node):
                    queue.pop()
                    children, leaves, saved = children + 1, leaves + message[2], saved + message[3]
                leaves = leaves or 1
                if node != shard:
                    queue.push((1 - depth, parent, leaves, saved))
                totals.append((children, leaves, saved))
            sums = dict(zip(read[-3:], map(pa.array, zip(*totals, strict=True)), strict=True)) if totals else {}
            yield pa.RecordBatch.from_arrays([sums.get(c, batch[c]) for c in columns], names=columns)

    columns = nodes.columns
    read = ["shard", "depth", "node", "parent", "own", "n_children", "n_leaves", "saved"]
    return nodes.repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "node").mapInArrow(forward, nodes.schema)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
               role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends: ``node, conv_id`` (``conv_col``).

    Nodes: ``node`` (an id), ``conv_id`` (the smallest with these first turns), ``depth`` (turns; 0
    for the root), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in
    the subtree, itself included), and ``saved_tokens``: the words of turns that need not be
    processed again when conversations share them, summed over the subtree.

    Turns are equal if role and text are; null counts as empty. They are ordered by ``turn_col``,
    null first, and turns with the same number by a hash. ``conversations`` adds conversations by id
    that may have no turns, which then end at the root. Rows without an integer id are left out. Repeated turns are turns of their own. No conversations give no nodes.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    turns = turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), text(role_col).alias("role"), text(text_col).alias("text"))
    turns = turns.where("conv is not null")
    listed = turns.select("conv")
    if conversations is not None:
        listed = listed.unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv")).where("conv is not null"))
    steps = materialize(number_steps(turns, listed.distinct()))
    nodes = materialize(steps.groupBy("node").agg(F.min("conv").alias("conv"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
                                                  F.count("*").alias("n_convs"), F.first("words").alias("words")))

    # Each upper node has more steps than this, so there are at most UPPER_NODES of them.
    many = F.col("n_convs") > steps.count() / UPPER_NODES
    upper = nodes.where(many)
    shards = steps.join(F.broadcast(upper.select("node")), "node", "left_anti").groupBy("conv").agg(F.min_by("node", "depth").alias("shard"))
    zero = F.lit(0).cast("long")
    summed = nodes.withColumns({"own": (F.col("n_convs") - 1) * F.col("words"), "n_children": zero, "n_leaves": zero, "saved": zero})
    lower = materialize(pass_totals_up(summed.where(~many).join(shards, "conv")))
    arrived = lower.where("node = shard").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    top = summed.where(many).drop("n_children", "n_leaves", "saved").join(arrived, "node", "left").fillna(0, ["n_children", "n_leaves", "saved"])
    totals = lower.unionByName(pass_totals_up(top.withColumn("shard", F.lit(ROOT)).select(lower.columns)))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    found = totals.join(parents, "parent", "left").select(
        "node", F.col("conv").alias(conv_col), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"))
    return found, steps.where("ends").select("node", F.col("conv").alias(conv_col))


def digest_ids(rows: DataFrame, key: str, id_col: str) -> DataFrame:
    """``key, sha256`` of each key's integer ids in ascending order, joined by commas.

    Blocks of ids become text where they are; only these texts meet in one task, which hashes
    one after the other and holds none of them for longer.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, sofar = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if sofar and key == name:
                    sofar.update(b"," + ids.encode())
                    continue
                if sofar:
                    done.append((name, sofar.hexdigest()))
                name, sofar = key, sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(("key", "sha256"), d, strict=True)) for d in done], schema=schema)
        if sofar:
            yield pa.RecordBatch.from_pylist([{"key": name, "sha256": sofar.hexdigest()}], schema=schema)

    schema = pa.schema([("key", pa.binary()), ("sha256", pa.string())])
    blocks = rows.groupBy(F.col(key).alias("key"), F.floor(F.col(id_col) / ID_BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list(id_col)), ",").alias("ids"))
    return blocks.repartition("key").sortWithinPartitions("key", "block").select("key", "ids").mapInArrow(
        digest, "key binary, sha256 string").withColumnRenamed("key", key)
