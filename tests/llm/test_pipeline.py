"""The corpus pipeline on the smallest tables and on odd rows."""

import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def test_stages_keep_the_columns_and_clean_documents(spark, tables):
    root = f"{tables}/sf0.001"
    given = docs = spark.read.parquet(f"{root}/documents.parquet")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == given.columns
        docs = docs.cache()
        counts.append(docs.select("doc_id").distinct().count())
    assert counts[0] == counts[1] == given.where("text rlike '\\\\p{L}'").count() >= counts[2] >= counts[3] > 0
    assert corpus_pipeline.run(spark, root).where("length(ids) = 0").count() == 0


def test_stages_take_odd_and_no_rows(spark, odd_docs, no_docs):
    for rows in (odd_docs, no_docs):
        docs = rows.withColumnRenamed("size", "n_chars").selectExpr("doc_id", "text", "lang", "source", "cast(n_chars as long) n_chars")
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, "")
        docs.collect()
