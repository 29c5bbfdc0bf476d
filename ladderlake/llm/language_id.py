"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.session import table_path

UNDETERMINED = "und"
#: Characters scored together; longer texts are cut into parts of this length.
BLOCK = 1 << 17


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _hashed_grams(text: str, orders: int, bits: int) -> np.ndarray:
    """The bucket of each n-gram: a row for each order, a column for each first character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    out = np.empty((orders, len(codes)), np.intp)
    h = np.zeros(len(codes), np.uint32)
    for n in range(orders):
        h = h * np.uint32(0x01000193)
        h[: len(codes) - n] += codes[n:] + np.uint32(1)
        out[n] = (h * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
    return out


def _blocks(texts: list[str], orders: int) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined up to a length: ``joined, rows, starts, ends``.

    Spaces end each text, so that no n-gram reaches into the next. A text longer than a block
    comes in parts that overlap by what an n-gram sees ahead.
    """
    parts, rows, starts, ends, length = [], [], [], [], 0
    for row, text in enumerate(texts):
        text = text.lower()
        for at in range(0, len(text), BLOCK):
            if length and length + min(len(text) - at, BLOCK) > BLOCK:
                yield "".join(parts), np.array(rows), np.array(starts), np.array(ends)
                parts, rows, starts, ends, length = [], [], [], [], 0
            part = text[at : at + BLOCK + orders - 1] + " " * orders
            rows.append(row)
            starts.append(length)
            ends.append(length + min(len(text) - at, BLOCK))
            parts.append(part)
            length += len(part)
    if rows:
        yield "".join(parts), np.array(rows), np.array(starts), np.array(ends)


def count_grams(labelled: DataFrame, text_col: str, label_col: str, orders: int, bits: int) -> DataFrame:
    """``label, bucket, n`` over all whole texts; each task adds up its own counts first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(1 << bits, np.int64))
        for batch in batches:
            texts, labels = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
            for label in set(labels):
                for joined, _, starts, ends in _blocks([texts[i] for i in np.flatnonzero(labels == label)], orders):
                    inside = np.zeros(len(joined) + 1, np.int8)
                    inside[starts] += 1
                    inside[ends] -= 1
                    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
                    for buckets in _hashed_grams(joined, orders, bits):
                        totals[label] += np.bincount(buckets[inside], minlength=1 << bits)
        for label, n in totals.items():
            buckets = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(buckets), pa.string()), pa.array(buckets, pa.int64()), pa.array(n[buckets])],
                                             names=["label", "bucket", "n"])

    return labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(text_col).cast("string").alias("_text"), F.col(label_col).cast("string").alias("_label")).mapInArrow(
        count, "label string, bucket long, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n"))


def identify_language(docs: DataFrame, labelled: DataFrame, text_col: str = "text", label_col: str = "lang", orders: int = 4, bits: int = 15,
                      evidence: int = 40) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, learnt from the whole texts of ``labelled``.

    Each text is a bag of its character n-grams of 1 to ``orders`` characters, lower-cased, hashed
    into ``2**bits`` buckets. A label's log-probabilities of the buckets are smoothed by one count
    each. All labels are held equally likely before a text is read. ``score`` is the posterior of
    the best label, with a text's evidence weighed as that of at most ``evidence`` characters, as
    neighbouring n-grams repeat each other; otherwise it would be 1 for every long text.
    A text that is null or has no letter gets ``und`` and 0, and so does every text when nothing
    could be learnt. Labelled rows without a text or label teach nothing; repeated rows count
    each time. Columns already called like the new ones are replaced.

    The driver collects and broadcasts one number for each label and bucket: 256 KB a label.
    """
    counts = count_grams(labelled, text_col, label_col, orders, bits).toPandas()
    labels = sorted(counts["label"].unique())
    table = np.ones((1 << bits, max(1, len(labels))))
    table[counts["bucket"].to_numpy(int), np.searchsorted(labels, counts["label"]).astype(int)] += counts["n"].to_numpy(float)
    model = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(np.log(table / table.sum(0)).T))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        known = np.flatnonzero(texts.map(_has_letter).to_numpy(bool)) if labels else []
        if len(known):
            logs, length = np.zeros((len(known), len(labels))), np.zeros(len(known))
            for joined, rows, starts, ends in _blocks(list(texts.iloc[known]), orders):
                edges = np.column_stack([starts, ends]).ravel()
                for buckets in _hashed_grams(joined, orders, bits):
                    for column, table in zip(logs.T, model.value, strict=True):
                        np.add.at(column, rows, np.add.reduceat(table.take(buckets), edges)[::2])
                np.add.at(length, rows, ends - starts)
            logs *= (np.minimum(length, evidence) / length / orders)[:, None]
            odds = np.exp(logs - logs.max(1, keepdims=True))
            names[known] = np.array(labels, object)[odds.argmax(1)]
            scores[known] = odds.max(1) / odds.sum(1)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return docs.withColumn("_found", predict(F.col(text_col).cast("string"))).withColumns(
        {"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by a checksum of their id, that the language model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document in the corpus, learnt from two thirds of the labelled ones."""
    docs = spark.read.parquet(table_path(root, "documents"))
    found = identify_language(docs.select("doc_id", "text"), docs.where(~held_out(F.col("doc_id"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
