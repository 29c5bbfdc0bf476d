"""Prepare a corpus for training a language model, from raw documents to packed sequences.

``STAGES`` lists the steps. Each takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next step's ``docs``. All but the last return the columns
of ``documents``: ``doc_id, text, lang, source, n_chars``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.llm.language_id import UNDETERMINED, identify_language
from ladderlake.llm.line_dedup import drop_shared_lines
from ladderlake.llm.mixing import mix_sources, repeat_taken
from ladderlake.llm.ngram_join import link_similar
from ladderlake.llm.packing import pack_documents
from ladderlake.operators.joins import materialize
from ladderlake.session import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _pass_few_texts(spark: SparkSession) -> None:
    """Hand texts to Python 500 at a time instead of 10,000: idle workers keep the memory of their largest batch."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")


def _measured(docs: DataFrame) -> DataFrame:
    """The columns of ``documents``, with ``n_chars`` of the text as it is now."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: null texts and those without a letter. Unlabelled ones get their language."""
    _pass_few_texts(spark)
    found = identify_language(docs, docs).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave lines that many documents share in one of them only; every document stays."""
    return _measured(drop_shared_lines(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once.

    Documents without an id are kept unless all of them are copies of documents with one.
    """
    _pass_few_texts(spark)
    first = link_similar(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_first")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["_first"]), "left_semi").dropDuplicates(["doc_id", "text"]).select(COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of words: documents are left out, cut or repeated."""
    return _measured(repeat_taken(mix_sources(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens; a row for each piece."""
    _pass_few_texts(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_common_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
