"""Packing, vectors, URLs and pages against plain versions, with odd rows. All data are made up."""

from __future__ import annotations

import os
import time
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from ladderlake.llm.neighbours import nearest_neighbours
from ladderlake.llm.packing import TextEncoder, pack_documents
from ladderlake.llm.url_filter import filter_urls

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


@cache
def encoder() -> TextEncoder:
    return TextEncoder(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))


@needs_tokenizers
@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(max_size=40) | st.just("<|endoftext|>"), max_size=4).map("".join))
def test_rank_file_gives_the_tokenizers_ids(text):
    assert encoder().encode(text) == tokenizer().encode(text, add_special_tokens=False).ids


@needs_tokenizers
@pytest.mark.parametrize("gap", [" " * 1_000_000, "\n" * 1_000_000, " \t\r\n\u2003" * 20_000])
@pytest.mark.parametrize("text", ["a{}b", "{}<|endoftext|>", "a {} ", "{}\u00e9{}1"])
def test_texts_with_very_long_gaps_have_the_tokenizers_ids(gap, text):
    assert encoder().encode(text.format(gap, gap)) == tokenizer().encode(text.format(gap, gap), add_special_tokens=False).ids


@needs_tokenizers
def test_packed_pieces_rebuild_every_document(spark, odd_docs, no_docs):
    ranks = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    gaps = [(500, " " * 1_000_000 + "x", "en", "s", 1), (501, "\n" * 1_000_000, "en", "s", 1)]
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(spark.createDataFrame(gaps, odd_docs.schema)).unionByName(
        spark.range(100, 400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("some words "), (F.col("id") * 7 % 900).cast("int")).alias("text"),
                                     F.lit("en").alias("lang"), F.lit("s").alias("source"), F.lit(1).alias("size"))).unionByName(
        spark.createDataFrame([(400, "one  <|endoftext|>\n\ntwo<|endoftext|>", "en", "s", 1)], odd_docs.schema))
    pieces = pack_documents(docs, ranks).collect()
    documents, sequences, encode = defaultdict(list), defaultdict(list), tokenizer()
    for p in pieces:
        documents[p["doc_id"]].append((p["start"], np.frombuffer(p["ids"], "<u4"), p["doc_tokens"]))
        sequences[p["sequence_id"]].append((p["offset"], len(p["ids"]) // 4))
    for row in docs.collect():
        ids = np.concatenate([ids for _, ids, _ in sorted(documents[row["doc_id"]], key=lambda p: p[0])])
        assert ids.tolist() == [*encode.encode(row["text"] or "", add_special_tokens=False).ids, 1]
    padding = 0
    for parts in sequences.values():
        parts.sort()
        length = sum(n for _, n in parts)
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]] and length <= 2048
        padding += 0 if length & (length - 1) == 0 else 2048 - length
    assert padding < 0.01 * sum(d[0][2] for d in documents.values())
    assert pack_documents(no_docs, ranks).count() == 0


def test_neighbours_are_mostly_the_nearest(spark):
    random = np.random.default_rng(2)
    x = np.round(random.standard_normal((3000, 16)), 2)
    x[::7] *= 3
    x[100:130] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0]), (None, [1.0] * 16), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, sample_rows=1024, leaf_rows=64).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    hits = 0
    for i in range(0, 3000, 20):
        scores = (x * x[i]).sum(1)
        scores[i] = -np.inf
        hits += len({v for v, _ in found[i]} & set(np.lexsort((np.arange(3000), -scores))[:20].tolist()))
        assert found[i] == sorted(found[i], key=lambda f: (-f[1], f[0])) and np.allclose([s for _, s in found[i]], scores[[v for v, _ in found[i]]])
    assert set(found) == set(range(0, 3000, 20)) and hits >= 0.9 * 20 * 150
    assert len(nearest_neighbours(table.limit(5), F.col("vec_id") == 0).collect()) == 4
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_longest_rule_decides_and_models_judge_the_rest(spark):
    rows = ["http://A.Example.ORG/es/1?x#y", "ftp://org", "x", "http://u.com/fr/?a://b/", "http://example.org/en/12", "http://xorg/", None, ""]
    rows += [f"http://good{i % 9}.org/news/{i}" for i in range(300)] + [f"http://bad{i % 9}.com/de/casino{i}" for i in range(300)]
    rows += ["http://good3.net/news/7", "http://bad3.net/de/casino7"]
    found = [tuple(r) for r in filter_urls(spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")).orderBy("page_id").select(
        "host", "path", "rule", "verdict").collect()]
    assert found[0] == ("a.example.org", "/es/1", "example.org/es/", "block") and found[3] == ("u.com", "/fr/", "com/fr/", "allow")
    assert found[4][2:] == ("example.org/en/1", "block") and found[1][:3] == ("org", "", None) and found[5][2] is None
    assert found[2][:3] == found[7][:3] == ("", "", None) and found[6] == found[7] == ("", "", None, "block")
    assert [f[2:] for f in found[-2:]] == [(None, "allow"), (None, "block")]
    assert filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
