"""Byte-pair encoding against the tiktoken library, and back to the texts. All texts are made up."""

from __future__ import annotations

import gc
import os
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ladderlake.llm.byte_pairs import SPLIT, BytePairs, decode_tokens, encode_texts, merge_table, read_ranks

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks(rank_file):
    return read_ranks(rank_file)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("library", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def pairs(ranks):
    return BytePairs(ranks, merge_table(ranks))


@settings(max_examples=100, deadline=None)
@given(st.lists(st.none() | st.text(max_size=60) | st.text(alphabet="aA1 \n\t'sé中ก\U0001f600", max_size=300), max_size=6))
def test_batches_have_the_librarys_ids(pairs, library, texts):
    ids = pairs.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode_ordinary(t or "") for t in texts]
    assert pairs.decode(ids).to_pylist() == [(t or "").encode() for t in texts]


def test_long_words_have_the_librarys_ids(pairs, library):
    rng = random.Random(3)
    texts = ["".join(rng.choices(alphabet, k=3000)) for alphabet in ("abcdefghijklmnopqrstuvwxyz", "ab", "the", "中文字的是", "การ")]
    texts += [c * n for c in ("a", " ", "\n", "=", "ー", "abc", "า") for n in (127, 129, 2001)]
    assert pairs.encode(pa.array(texts)).to_pylist() == [library.encode_ordinary(t) for t in texts]
    # The library can't split these itself.
    ids = pairs.encode(pa.array([" " * 1_000_000 + "x", "\n" * 1_000_000]))
    assert pairs.decode(ids).to_pylist() == [b" " * 1_000_000 + b"x", b"\n" * 1_000_000]


def test_every_row_is_encoded_and_decoded(spark, odd_docs, no_docs, rank_file, library):
    encoded = decode_tokens(encode_texts(odd_docs, rank_file, ids_col="size"), rank_file, ids_col="size")
    rows = encoded.collect()
    assert encoded.columns == [*odd_docs.columns, "decoded"] and len(rows) == odd_docs.count()
    assert all(r["size"] == library.encode_ordinary(r["text"] or "") and r["decoded"] == (r["text"] or "").encode() for r in rows)
    assert decode_tokens(encode_texts(no_docs, rank_file), rank_file).count() == 0


def test_a_large_batch_is_handed_on_in_small_ones(pairs, library):
    texts = [f"word{i} " * 2000 for i in range(300)] + [None, ""]
    encoded = list(pairs.encoded_blocks(pa.array(texts)))
    decoded = [list(pairs.decoded_blocks(ids)) for ids in encoded]
    assert len(encoded) > 5 and max(part.nbytes for part in encoded) < 3_000_000
    assert [ids for part in encoded for ids in part.to_pylist()] == [library.encode_ordinary(t or "") for t in texts]
    assert [text for parts in decoded for part in parts for text in part.to_pylist()] == [(t or "").encode() for t in texts]


def test_missing_lists_and_unknown_ids_stand_for_nothing(pairs, library):
    ids = library.encode_ordinary("two words")
    tokens = pa.array([None, [], [*ids, 10_000_000, None, -5]], pa.list_(pa.int32()))
    assert pairs.decode(tokens).to_pylist() == [None, b"", b"two words"]


def test_forgotten_words_are_freed_at_once(ranks):
    pairs = BytePairs(ranks, [])
    gc.collect()
    pairs._forget()
    assert gc.collect() == 0  # nothing was left for the collector
