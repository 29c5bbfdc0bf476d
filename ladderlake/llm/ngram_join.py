"""N-gram Jaccard join: documents whose sets of word n-grams mostly agree form groups.

Documents with equal sets are one. Hashes of each set's minima bring together documents that may
agree, and so form clusters. A cluster is cut into tiles of documents of similar size. In a tile,
bitmaps bound from above what two sets share; only pairs that can be similar enough are compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderlake.llm import bytes as tb
from ladderlake.llm.components import component_labels
from ladderlake.operators.joins import materialize
from ladderlake.session import table_path


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct n-grams, A-Z read as a-z.

    Fewer than ``n`` words are one n-gram; no words are none.
    """
    starts = tb.word_starts(data, offsets)
    words, edges = tb.span_hashes(data, starts, tb.FOLDED_CODES), np.searchsorted(starts, offsets)
    grams = tb.windows(words, n)
    return [np.unique(grams[a : b - n + 1]) if b - a >= n else tb.windows(words[a:b], max(1, b - a)) ^ np.uint64(b - a)
            for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _sketch_block(sets: list[np.ndarray], rows: int, bands: int) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that stand for each (non-empty) set, and a key for each band of ``rows`` minima."""
    joined, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    whole = np.column_stack([np.add.reduceat(tb.mix(joined ^ np.uint64(salt)), starts) for salt in (1, 2)])
    salts = tb.mix(np.arange(1, 2 * rows * bands + 1, dtype=np.uint64)).reshape(bands, rows, 2)
    keys = np.empty((len(sets), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(sets), np.uint64(band + 1))
        for flip, factor in salts[band]:
            key = tb.mix(key ^ np.minimum.reduceat((joined ^ flip) * (factor | np.uint64(1)), starts))
        keys[:, band] = key
    return whole, keys


def sketch_sets(docs: DataFrame, n: int, rows: int, bands: int) -> DataFrame:
    """``id, n_shingles, whole, keys`` from ``id, text``. ``whole`` is null for an empty set."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in tb.text_blocks(batch.column(1)):
                sets = ngram_sets(data, offsets, n)
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                whole, keys = np.full(len(sets), None, object), np.full(len(sets), None, object)
                if len(full):
                    sums, found = _sketch_block([sets[i] for i in full], rows, bands)
                    whole[full] = [row.tobytes() for row in sums]
                    keys[full] = list(found.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(sizes, pa.int64()), pa.array(whole, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                    names=["id", "n_shingles", "whole", "keys"])

    return docs.mapInArrow(sketch, f"id {dict(docs.dtypes)['id']}, n_shingles long, whole binary, keys array<long>")


def linked_groups(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """``(set, first set of its group)`` for the groups that links make among a tile's sets.

    Two sets are linked if what both hold is at least ``percent`` of what either holds. Sets with
    the same ``side`` are compared only if all have it. A pair that earlier links join already
    isn't compared.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sets, sizes, side = [sets[i] for i in order], sizes[order], side[order]
    one_side = side.min() == side.max()
    # Four bits or more for each n-gram of the largest set keep chance matches few.
    words = max(1, 1 << int(4 * sizes[-1] - 1).bit_length() >> 6)
    bits = np.zeros((len(sets), words), np.uint64)
    for row, s in zip(bits, sets, strict=True):
        np.bitwise_or.at(row, ((s >> np.uint64(6)) & np.uint64(words - 1)).astype(np.intp), np.uint64(1) << (s & np.uint64(63)))
    group = np.arange(len(sets))
    for i, s in enumerate(sets):
        end = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
        others = np.arange(i + 1, end)
        others = others[(group[others] != group[i]) & (one_side | (side[others] != side[i]))]
        only_here = np.bitwise_count(bits[i] & ~bits[others]).sum(1, dtype=np.int64)
        only_there = np.bitwise_count(bits[others] & ~bits[i]).sum(1, dtype=np.int64)
        most = np.minimum(sizes[i] - only_here, sizes[others] - only_there)
        others = others[100 * most >= percent * (sizes[i] + sizes[others] - most)]
        while len(others):
            j, others = others[0], others[1:]
            both = np.intersect1d(s, sets[j], assume_unique=True).size
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                group[group == group[j]] = group[i]
                others = others[group[others] != group[i]]
    return [(int(order[i]), int(order[g])) for i, g in enumerate(group) if i != g]


def cut_into_tiles(members: DataFrame, percent: int, tile_cost: int) -> DataFrame:
    """Add ``side``, ``low`` and ``high``: a row for each tile that a member of a cluster belongs to.

    ``members``: ``cluster, class, whole, id, n_shingles``. A cluster's members in order of size are cut into
    blocks of a bounded cost, using only counts by size band. Tile (low, high) compares these two
    blocks. A member meets the blocks with its own and both neighbouring bands; the band's width is
    such that no set further off can be similar enough.
    """
    band = F.floor(F.log("n_shingles") / F.log(F.lit(100 / percent)) + 1e-9)
    # A small set costs as much as one of 500 n-grams, which bounds the number of sets too.
    cost = F.greatest(F.col("n_shingles"), F.lit(500))
    members = members.withColumns({"band": band, "cost": cost})
    by_size = Window.partitionBy("cluster").orderBy("band")
    upto = lambda last: F.coalesce(F.sum("total").over(by_size.rangeBetween(Window.unboundedPreceding, last)), F.lit(0))
    bands = members.groupBy("cluster", "band").agg(F.sum("cost").alias("total")).select(
        "cluster", "band", "total", upto(-2).alias("first"), upto(-1).alias("start"), upto(1).alias("end"))
    block = lambda at: F.floor(at / tile_cost).cast("int")
    share = F.pmod(F.xxhash64("whole"), F.lit(1 << 20)) / float(1 << 20)
    return (members.join(bands, ["cluster", "band"]).withColumn("side", block(F.col("start") + share * F.col("total")))
            .withColumn("other", F.explode(F.sequence(block(F.col("first")), block(F.col("end") - 1))))
            .select("cluster", "class", "whole", "id", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high")))


def may_hold(few: DataFrame, column: str, many: DataFrame, bits: int = 26) -> Column:
    """A condition on ``many`` that holds for all values of ``column`` in ``few``, and for some others.

    It keeps most rows without a partner out of a shuffle. Hashed values set bits of a bitmap of
    ``2**bits`` bits (8 MB), which is all that the driver collects and sends out.
    """
    place = F.pmod(F.xxhash64(column), F.lit(1 << bits)) + 1
    rows = few.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap")).collect()
    bitmap = np.zeros((1 << bits) // 8, np.uint8)
    for row in rows:
        part = np.frombuffer(row["bitmap"], np.uint8)
        bitmap[(row["part"] - 1) * len(part) :][: len(part)] = part
    sent = few.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def is_set(places: pd.Series) -> pd.Series:
        at = places.to_numpy() - 1
        return pd.Series((sent.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return is_set(F.pmod(F.xxhash64(many[column]), F.lit(1 << bits)) + 1)


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80, rows: int = 5, bands: int = 45,
                 tile_cost: int = 64_000) -> DataFrame:
    """The near-duplicate group of every document: ``id_col``, ``n_shingles``, ``component_id``.

    A document's set holds its distinct n-grams of ``n`` words; fewer words are one n-gram. Two
    documents are linked if they share at least ``percent`` of all n-grams of both; links are exact.
    ``component_id`` is the smallest id that can be reached by links. Null texts and those without
    words have no n-grams and are linked with nothing. Repeated rows are linked like other copies.
    Rows without an id can link others, and have the smallest id of the others if there is one.

    Two documents are compared if they agree in one of ``bands`` keys, each made of ``rows`` minima
    over the set (or are joined through others that do). With the defaults a pair at the limit of
    80 % is missed with a probability of 2 in 100 million, one at 90 % never in practice.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = materialize(sketch_sets(texts, n, rows, bands))
    classes = materialize(sketches.where("whole is not null").groupBy("whole").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")).withColumn("class", F.monotonically_increasing_id()))

    # A key's classes all lead to its smallest class, and so to the smallest such lead of any of them.
    keyed = classes.select("class", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("class").alias("lead"), F.max("class").alias("last")).where("lead != last").drop("last")
    near = materialize(keyed.join(shared, "key").groupBy("class").agg(F.collect_set("lead").alias("leads"), F.min("lead").alias("first")))
    clusters = component_labels(near.select(F.explode("leads").alias("src"), F.col("first").alias("dst")))
    near = near.join(clusters.withColumnRenamed("id", "first"), "first", "left").select("class", F.coalesce("label", "first").alias("cluster"))

    # One text for each class. If an id has several texts, those of other classes are left out below.
    members = materialize(classes.drop("keys").join(near, "class"))
    tiles = cut_into_tiles(members, percent, tile_cost).join(texts.where(may_hold(members, "id", texts)), "id")

    def link(tile: pd.DataFrame) -> pd.DataFrame:
        found: dict[int, tuple[np.ndarray, int]] = {}
        for first, _, data, offsets in tb.text_blocks(pa.array(tile["text"], pa.string(), from_pandas=True)):
            for s, row in zip(ngram_sets(data, offsets, n), tile.iloc[first:].itertuples(), strict=False):
                if len(s) and _sketch_block([s], 0, 0)[0].tobytes() == row.whole:
                    found[row[1]] = s, row.side
        if len(found) < 2:
            return pd.DataFrame(columns=["src", "dst"], dtype=object)
        names, (sets, side) = list(found), zip(*found.values(), strict=True)
        return pd.DataFrame([(names[a], names[b]) for a, b in linked_groups(list(sets), np.array(side), percent)], columns=["src", "dst"], dtype=object)

    links = tiles.select("class", "whole", "side", "text", "cluster", "low", "high").groupBy("cluster", "low", "high").applyInPandas(link, "src long, dst long")
    linked = classes.select("class", "whole", "id").join(component_labels(links).withColumnRenamed("id", "class"), "class", "left")
    linked = linked.withColumn("label", F.coalesce("label", "class"))
    named = linked.select("whole", "label").join(linked.groupBy("label").agg(F.min("id").alias("component_id")), "label").drop("label")
    return sketches.select("id", "n_shingles", "whole").join(named, "whole", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over the whole corpus: five-word n-grams, 80 % shared."""
    return link_similar(spark.read.parquet(table_path(root, "documents")))
