"""Byte-level BPE: texts become token ids, and token ids become texts again.

A text is split into words, and each word starts as one token per byte. Each step contracts the pairs
of the lowest rank in every word that still has one, for all new words of a block at once. A word is
merged once and then remembered.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.llm.bytes import joined_bytes, row_blocks
from ladderlake.session import table_path

#: How these vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text and ids handled together, and bytes of words merged together.
BLOCK, IDS, MERGE_BYTES = 1 << 19, 1 << 16, 1 << 17
#: Longer words are merged in pieces of this many bytes, which overlap by half.
PIECE = 128
#: Distinct words after which a task forgets those it has merged.
KNOWN = 100_000

#: Stands for a pair that no merge joins.
NONE = np.iinfo(np.int32).max


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a token in base64 and its rank on each line."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_table(ranks: dict[bytes, int]) -> list[tuple[int, int, int]]:
    """``first, second, merged``: the two tokens that each longer token arises from.

    They are what is left of its bytes when all merges of lower ranks are done.
    """
    merges = []
    for token, rank in ranks.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            found = [ranks.get(a + b, rank) for a, b in zip(parts, parts[1:], strict=False)]
            at = found.index(min(found))
            if found[at] >= rank:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            merges.append((ranks[parts[0]], ranks[parts[1]], rank))
    return merges


class BytePairs:
    """Encodes and decodes batches."""

    def __init__(self, ranks: dict[bytes, int], merges: list[tuple[int, int, int]]):
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        # The bytes of all tokens in a row. The last place is for ids that the vocabulary lacks.
        self.lengths, self.places = np.zeros((2, max(ranks.values()) + 2), np.int64)
        ids, lengths = np.array(list(ranks.values())), np.array(list(map(len, ranks)))
        self.lengths[ids], self.places[ids] = lengths, lengths.cumsum() - lengths
        self.bytes = np.frombuffer(b"".join(ranks), np.uint8)
        first, second, merged = np.array([*sorted(merges), (NONE, NONE, NONE)], np.int64).T
        self.pairs, self.merged = first << 32 | second, merged.astype(np.int32)
        self.split = regex.compile(SPLIT)
        self._forget()

    def _forget(self) -> None:
        self.known = defaultdict(count().__next__)  # the number of each word
        self.ids, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _merge_block(self, ids: np.ndarray, word: np.ndarray) -> None:
        """Merge the tokens ``ids`` of the words numbered ``word`` in place; a token that joins the one before it becomes -1."""
        at = np.arange(len(ids))  # the tokens of words that aren't done

        def joined_with_next(which: np.ndarray) -> np.ndarray:
            one, other = at[which], at[np.minimum(which + 1, len(at) - 1)]
            pair = ids[one].astype(np.int64) << 32 | ids[other]
            found = np.searchsorted(self.pairs, pair)
            return np.where((self.pairs[found] == pair) & (one != other) & (word[one] == word[other]), self.merged[found], NONE)

        merged = joined_with_next(at)
        while len(at):
            starts = np.flatnonzero(np.diff(word[at], prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(merged, starts), np.diff(starts, append=len(at)))
            going = lowest < NONE
            at, merged = at[going], merged[going]
            low, n = merged == lowest[going], np.arange(1, len(at) + 1)
            # In a run of one token, that is every other pair.
            joins = np.flatnonzero(low & ((n - np.maximum.accumulate(np.where(low, 0, n))) % 2 == 1))
            ids[at[joins]], ids[at[joins + 1]] = merged[joins], -1
            changed, stays = np.zeros((2, len(at)), bool)
            changed[joins] = changed[joins[joins > 0] - 1] = True
            stays[:] = True
            stays[joins + 1] = False
            at, merged = at[stays], merged[stays]
            changed = np.flatnonzero(changed[stays])
            merged[changed] = joined_with_next(changed)

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        out, counts = [np.zeros(0, np.int32)], np.zeros(len(words), np.int64)
        ends = np.cumsum([0, *map(len, words)])
        for first, last in row_blocks(ends, MERGE_BYTES):
            ids = self.byte_ids[np.frombuffer(b"".join(words[first:last]), np.uint8)]
            word = np.repeat(np.arange(last - first), np.diff(ends[first : last + 1]))
            self._merge_block(ids, word)
            out.append(ids[ids >= 0])
            counts[first:last] = np.bincount(word[ids >= 0], minlength=last - first)
        return np.concatenate(out), counts

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Merge a long word in overlapping pieces, which go on from one to the next at a token that both have.

        Tokens are right if each two neighbours are, so they are right as a whole. Pieces without a
        common token are made longer.
        """
        size = PIECE
        while True:
            starts = range(0, max(1, len(word) - size // 2), size // 2)
            pieces = [word[s : s + size] for s in starts]
            distinct = list(dict.fromkeys(pieces))
            ids, counts = self._merge(distinct)
            tokens = dict(zip(distinct, np.split(ids, counts.cumsum()[:-1]), strict=True))
            out, at, last = [], 0, None
            for start, piece in zip(starts, pieces, strict=True):
                ids = tokens[piece]
                edges = start + np.concatenate([[0], self.lengths[ids].cumsum()])
                if last is not None:
                    _, mine, its = np.intersect1d(edges[:-1] << 32 | edges[1:], last[1][:-1] << 32 | last[1][1:], return_indices=True)
                    if not len(mine):
                        break
                    out.append(last[0][at : its[0]])
                    at = mine[0]
                last = ids, edges
            else:
                return np.concatenate([*out, last[0][at:]])
            size *= 2

    def _learn(self) -> None:
        """Merge all words that have got a number since the last time."""
        new = [word.encode() for word in islice(self.known, len(self.counts), None)]
        long = np.array([len(w) > PIECE for w in new], bool)
        ids, sizes = self._merge([w for w in new if len(w) <= PIECE])
        longer = [self._merge_long(w) for w in new if len(w) > PIECE]
        counts = np.zeros(len(new), np.int64)
        counts[~long], counts[long] = sizes, list(map(len, longer))
        starts = np.zeros(len(new), np.int64)
        starts[~long] = len(self.ids) + sizes.cumsum() - sizes
        starts[long] = len(self.ids) + len(ids) + counts[long].cumsum() - counts[long]
        self.ids = np.concatenate([self.ids, ids, *longer])
        self.starts, self.counts = np.concatenate([self.starts, starts]), np.concatenate([self.counts, counts])

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text; null texts have none."""
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *self.encoded_blocks(texts)])

    def encoded_blocks(self, texts: pa.Array) -> Iterator[pa.Array]:
        """What ``encode`` gives, a few texts at a time, so that a large batch isn't held twice."""
        for first, last in row_blocks(joined_bytes(texts)[1], BLOCK):
            if len(self.known) > KNOWN:
                self._forget()
            words = [self.split.findall(text or "") for text in texts[first:last].to_pylist()]
            ends = np.cumsum([0, *map(len, words)])
            number = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, ends[-1])
            self._learn()
            at, ids = _gathered(self.ids, self.starts[number], self.counts[number])
            yield pa.ListArray.from_arrays(pa.array(at[ends], pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, tokens: pa.Array) -> pa.Array:
        """The bytes of each list of ids; null for null. Ids that the vocabulary lacks stand for nothing."""
        return pa.concat_arrays([pa.array([], pa.binary()), *self.decoded_blocks(tokens)])

    def decoded_blocks(self, tokens: pa.Array) -> Iterator[pa.Array]:
        """What ``decode`` gives, a few texts at a time."""
        counts = np.array(tokens.value_lengths().fill_null(0), np.int64)
        for first, last in row_blocks(np.concatenate([[0], counts.cumsum()]), IDS):
            part = tokens[first:last]
            ids = part.flatten().fill_null(-1).to_numpy()
            ids = np.where((ids >= 0) & (ids < len(self.lengths)), ids, -1)
            at, data = _gathered(self.bytes, self.places[ids], self.lengths[ids])
            ends, data = at[np.cumsum([0, *counts[first:last]])], data.tobytes()
            yield pa.array([None if null else data[a:b] for null, a, b in zip(part.is_null().to_pylist(), ends, ends[1:], strict=False)], pa.binary())


def _gathered(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slices of ``values`` in a row, after where each of them starts (plus the end)."""
    at = np.concatenate([[0], counts.cumsum()])
    return at, values[np.arange(at[-1]) + np.repeat(starts - at[:-1], counts)]


def encode_texts(docs: DataFrame, rank_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as the column ``ids_col``; a column already called so is replaced.

    ``rank_file`` is a vocabulary of byte-level BPE, read once by the caller's process. Each match
    of the split pattern is merged on its own, and names of special tokens are ordinary text. Null
    and empty texts have an empty list. Repeated rows have the same ids.
    """
    ranks = read_ranks(rank_file)
    merges = merge_table(ranks)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from chain.from_iterable(map(BytePairs(ranks, merges).encoded_blocks, batches))

    return docs.withColumn(ids_col, encode(F.col(text_col).cast("string")))


def decode_tokens(tokens: DataFrame, rank_file: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that each list of token ids stands for as the column ``bytes_col``.

    Null lists give null, empty ones no bytes, and ids that the vocabulary lacks nothing. All of a
    text's ids give the text; some of them may end within a character.
    """
    ranks = read_ranks(rank_file)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from chain.from_iterable(map(BytePairs(ranks, []).decoded_blocks, batches))

    return tokens.withColumn(bytes_col, decode(F.col(ids_col)))


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests stand for the ids and the decoded bytes.

    ``tokenizer_dir`` holds ``byte_bpe_multi_50k.tiktoken``; the default is the environment's TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return decode_tokens(encode_texts(docs, ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
