"""Packing: documents become training sequences of one length with little padding.

Each partition packs its documents on its own and in one pass, with a fixed number of windows
open at a time, so memory doesn't grow with the data and nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.llm.byte_pairs import SPLIT, BytePairs, merge_table, read_ranks
from ladderlake.session import table_path

#: Tokens of this vocabulary that no merge gives: wherever a text holds the name, it stands for the id.
ADDED = {"<|endoftext|>": 50256}
#: Pieces given back to Spark at a time, of at most 8 KB each: both sides hold several copies of them.
PIECES = 256


#: White space that tiktoken, which steps back from its end, may find too long to split.
LONG_GAP = regex.compile(r"\s{10000,}")


class TextEncoder:
    """Texts to ids, by the byte-level vocabulary of a rank file and the added tokens."""

    def __init__(self, rank_file: str):
        self.ranks = read_ranks(rank_file)
        self.library = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=ADDED)

    @cached_property
    def pairs(self) -> BytePairs:
        return BytePairs(self.ranks, merge_table(self.ranks))

    def encode(self, text: str) -> list[int]:
        ids, at = [], 0
        for gap in LONG_GAP.finditer(text):
            end = gap.end()
            if end < len(text) and not text.startswith(tuple(ADDED), end):
                end -= 1  # the last space belongs to the next word
            ids += self.library.encode(text[at : gap.start()], allowed_special="all")
            ids += self.pairs.encode(pa.array([text[gap.start() : end]]))[0].as_py()
            at = end
        return ids + self.library.encode(text[at:], allowed_special="all")


@cache
def text_encoder(rank_file: str) -> TextEncoder:
    """The encoder of a rank file, made once in each process."""
    return TextEncoder(rank_file)


class Packer:
    """Places token lists into windows; ``full`` gets the pieces of each window that is done.

    A piece is ``(document, start, ids, tokens of the document)``.
    """

    def __init__(self, length: int, open_windows: int, least: int):
        self.length, self.most_open, self.least = length, open_windows, least
        self.open: list[tuple[int, list]] = []  # free tokens, pieces
        self.full: list[list] = []

    def add(self, document, ids: np.ndarray) -> None:
        """Fill whole windows first, then put the rest where it fits best."""
        total, start = len(ids), 0
        while total - start >= self.length:
            self.full.append([(document, start, ids[start : start + self.length], total)])
            start += self.length
        if start < total:
            self._place((document, start, ids[start:], total))

    def _place(self, piece: tuple) -> None:
        document, start, ids, total = piece
        fits = [(free, i) for i, (free, _) in enumerate(self.open) if free >= len(ids)]
        if fits:
            free, i = min(fits)
            self.open[i][1].append(piece)
            self.open[i] = (free - len(ids), self.open[i][1])
            if free == len(ids):
                self.full.append(self.open.pop(i)[1])
            return
        if len(self.open) == self.most_open:
            free, pieces = self.open.pop(min(range(len(self.open)), key=lambda i: self.open[i][0]))
            if free >= self.least:  # the head of this piece fills the gap
                pieces.append((document, start, ids[:free], total))
                start, ids = start + free, ids[free:]
            self.full.append(pieces)
        self.open.append((self.length - len(ids), [(document, start, ids, total)]))

    def finish(self) -> None:
        """Merge the windows left open into full ones; cut the last at powers of two."""
        pieces = [p for _, window in sorted(self.open, key=lambda w: w[0]) for p in window]
        left = sum(len(p[2]) for p in pieces)
        self.open = []
        room, window = 0, []
        for document, start, ids, total in pieces:
            while len(ids):
                if not room:
                    room = min(self.length, 1 << (left.bit_length() - 1))
                    window = []
                    self.full.append(window)
                n = min(room, len(ids))
                window.append((document, start, ids[:n], total))
                start, ids, room, left = start + n, ids[n:], room - n, left - n


def pack_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", length: int = 2048,
                   end_id: int = 1, open_windows: int = 32, least: int = 16) -> DataFrame:
    """Cut documents into pieces and pack these into sequences of at most ``length`` tokens.

    Returns a row per piece: ``id_col``, ``start`` (tokens of the document before it), ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``, ``offset`` (of the
    piece in its sequence). Each document ends with the token ``end_id``; null and empty texts
    consist of it alone. Repeated rows are packed as often as they occur.

    A partition keeps ``open_windows`` windows. A piece goes to the window that it fills best. If
    none has room, the fullest is closed, and if its gap is at least ``least`` tokens, the piece's
    head fills it. The windows left at a partition's end are merged; what doesn't fill a last
    sequence is cut at powers of two, which batches of shorter sequences take without padding.
    Sequence ids are unique, not consecutive. A task that runs again gives the same result as
    long as its input rows come in the same order.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(rank_file)
        packer, sequence = Packer(length, open_windows, least), TaskContext.get().partitionId() << 40
        end = np.array([end_id], np.uint32)

        def flush(most: int) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            while sum(map(len, packer.full)) > most:
                rows, n = [], 0
                while n < len(packer.full) and len(rows) < PIECES:
                    offset = 0
                    for document, start, ids, total in packer.full[n]:
                        rows.append((document, start, ids.astype("<u4").tobytes(), total, sequence, offset))
                        offset += len(ids)
                    sequence, n = sequence + 1, n + 1
                del packer.full[:n]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        for batch in batches:
            types = [batch.schema.field(0).type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for document, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array(encoder.encode(text.as_py() or ""), np.uint32)
                packer.add(document, np.concatenate([ids, end]))
                if len(packer.full) > PIECES:
                    yield from flush(PIECES)
        packer.finish()
        yield from flush(0)

    names = ["_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    kind = docs.schema[id_col].dataType.simpleString()
    packed = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text")).mapInArrow(
        pack, f"_id {kind}, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
    return packed.withColumnRenamed("_id", id_col)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole corpus; a CRC-32 of each piece's ids stands for them.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``; the default is the environment's TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(spark.read.parquet(table_path(root, "documents")), ranks).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
