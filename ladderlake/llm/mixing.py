"""Mixing sources to target weights: each source gives an exact number of words.

Documents get a key by hash, which puts each source in random but repeatable order. The order is
cut at the source's budget; a source with a budget above its size is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderlake.llm.bytes import WHITE_SPACE
from ladderlake.session import table_path

WORD_GAP = f"[{WHITE_SPACE}]+"


def count_words(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    text = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(text == "", 0).otherwise(F.size(F.split(text, WORD_GAP))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_epochs: float) -> DataFrame:
    """Share all words among the sources by weight, at most ``most_epochs`` times a source's size.

    ``sizes``: ``source, source_size``, one row per source; adds ``target``. Sources in order weigh
    ``weights`` in turn. What a full source can't take goes to the others by weight. With the
    sources sorted by how soon they are full, the full ones come first, so running sums find the
    others' share without a loop. The windows see one row per source, not its documents.
    """
    turn = F.row_number().over(Window.orderBy("source")) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("_most") / F.col("_weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    words_left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(earlier), F.lit(0.0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    # Words per weight if all earlier sources are full. The first source that this doesn't fill has the largest.
    share = F.max(F.when(F.col("_most") > F.col("_share") * F.col("_weight"), F.col("_share"))).over(everything)
    return (sizes.withColumn("_weight", weight).withColumn("_most", F.col("source_size") * float(most_epochs))
            .withColumn("_share", words_left / weight_left).withColumn("_share", share)
            .withColumn("target", F.coalesce(F.least("_most", F.col("_share") * F.col("_weight")), "_most"))
            .drop("_weight", "_most", "_share"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (1, 2, 3), most_epochs: float = 3, ranges: int = 4096) -> DataFrame:
    """How many words of each document the mix takes.

    Adds ``size``, ``source_size``, ``target`` and ``taken`` to the columns given (and replaces
    columns called so). ``target`` is the source's budget, see ``source_targets``; sources are
    ordered by code point, null last. Each source is taken as often as it fits whole, then once
    more in the order of the documents' keys up to the budget, which may end inside a document.
    So what a source gives equals its target, rounded to a word. Null texts and those without
    words have size 0 and give nothing. Repeated rows are documents of their own.

    The keys are cut into ``ranges`` even ranges. Running sums first go over the ranges of a source
    and then over the documents of one range, so no task holds a whole source.
    """
    new = ["size", "source_size", "target", "taken"]
    docs = docs.drop(*(c for c in new if c not in (id_col, text_col, source_col)))
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    # One non-null text that sorts as the source does, with null last.
    source = F.coalesce(F.concat(F.lit("0"), F.col(source_col).cast("string")), F.lit("1"))
    keyed = docs.withColumns({"size": count_words(F.col(text_col)), "_source": source, "_key": key, "_range": F.pmod(key, F.lit(ranges))})

    words = keyed.groupBy("_source", "_range").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(words.groupBy(F.col("_source").alias("source")).agg(F.sum("_words").alias("source_size")), weights, most_epochs)
    starts = words.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0))).drop("_words").join(
        targets.withColumnRenamed("source", "_source"), "_source")

    within = Window.partitionBy("_source", "_range").orderBy("_key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(starts, ["_source", "_range"])
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - whole * F.col("source_size") - F.col("_before") - F.col("_within")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.withColumn("taken", taken.cast("long")).select(*docs.columns, *new)


def repeat_taken(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The mix itself: each document as often as it is taken, the last copy cut after its last word taken."""
    copies = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))
    left = F.col("taken") - (F.col("_copy") - 1) * F.col("size")
    # Cut before each word, so that white space stays as it was.
    pieces = F.split(F.ltrim(F.col(text_col), F.lit(WHITE_SPACE)), f"(?<=[{WHITE_SPACE}])(?=[^{WHITE_SPACE}])")
    cut = F.array_join(F.slice(pieces, F.lit(1), left.cast("int")), "")
    return (mixed.where(F.col("taken") > 0).withColumn("_copy", copies)
            .withColumn(text_col, F.when(left >= F.col("size"), F.col(text_col)).otherwise(cut))
            .drop("_copy", "size", "source_size", "target", "taken"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mix the whole corpus: source sizes, targets and the words taken of every document."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
