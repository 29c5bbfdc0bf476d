"""Line deduplication: lines that many documents share stay in one document only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.llm.bytes import WHITE_SPACE
from ladderlake.operators.joins import materialize
from ladderlake.session import table_path

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """A line without white space around it and with A-Z as a-z: what makes two lines the same."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), CAPITALS, CAPITALS.lower())


def _hash(key: Column) -> Column:
    """128 bits: unlike 64, enough for trillions of lines without two different ones meeting."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def _without(lines: Column, lost: Column) -> Column:
    """The lines whose positions ``lost``, an ascending array, doesn't hold; each line and position is looked at once."""
    before = lambda i: F.coalesce(F.get(lost, i - 1), F.lit(-1))
    flags = F.flatten(F.transform(lost, lambda at, i: F.concat(F.array_repeat(F.lit(False), at - before(i) - 1), F.array(F.lit(True)))))
    return F.array_compact(F.zip_with(lines, flags, lambda line, gone: F.when(gone, F.lit(None)).otherwise(line)))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 5,
                      min_chars: int = 40) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the largest id holding them.

    Lines are the text split at line feeds, compared by ``line_key``; keys shorter than
    ``min_chars`` always stay. Returns the rows and columns given, with ``text_col`` put together
    again from the lines that stay, by position, plus ``n_lines`` and ``n_dropped``. A null text is
    one empty line. Rows with the same id are one document: they count once and lose the same
    lines. Rows without an id count for nothing and stay whole. A column already called
    ``n_lines`` or ``n_dropped`` is replaced; all others stay, whatever their names.

    Only hashes and positions of lines are shuffled to find the shared ones; texts move once, to
    meet the positions that their document loses.
    """
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")
    # Texts with one id may differ, and so may the positions of their lines.
    key = [F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy")]
    keyed = F.transform(lines, lambda line, at: F.struct(at.alias("at"), line_key(line).alias("key")))
    long = F.transform(F.filter(keyed, lambda x: F.char_length(x["key"]) >= min_chars), lambda x: F.struct(x["at"].alias("at"), _hash(x["key"]).alias("line")))
    held = materialize(docs.where(F.col(id_col).isNotNull()).select(*key, F.inline(long)))
    # Stored, so that the join below shuffles both sides and Spark can split the commonest lines.
    shared = materialize(held.groupBy("line").agg(F.count_distinct("id").alias("n"), F.max("id").alias("keeper")).where(F.col("n") >= min_docs))
    lost = held.join(shared, "line").where(F.col("id") != F.col("keeper")).groupBy("id", "copy").agg(F.sort_array(F.collect_set("at")).alias("lost"))

    joined = docs.select(F.struct("*").alias("row"), lines.alias("lines"), *key).join(lost, ["id", "copy"], "left")
    kept = F.when(F.col("lost").isNull(), F.col("lines")).otherwise(_without(F.col("lines"), F.col("lost")))
    new = {text_col: F.array_join(kept, "\n"), "n_lines": F.size("lines").cast("long"), "n_dropped": F.coalesce(F.size("lost"), F.lit(0)).cast("long")}
    same = {c: F.col("row").getField(c) for c in docs.columns}
    return joined.select(*(column.alias(name) for name, column in (same | new).items()))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drop shared lines from every document of the corpus; texts are returned as SHA-256 digests."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
