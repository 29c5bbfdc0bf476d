"""Quality rules: an isolation forest over rule statistics finds anomalous documents.

Every document gets a few counts over its whole text. Two fixed rules reject documents that are
too short or mostly repetition. For the rest, an isolation forest measures how few random splits
set a document's statistics apart from those of other documents. Documents set apart sooner
than a threshold are dropped; the threshold comes from all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.llm import bytes as tb
from ladderlake.operators.joins import materialize
from ladderlake.session import table_path

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]


def _flags(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[[ord(c) for c in characters]] = True
    return out


SYMBOLS = _flags("#*$%&|<>")
MARKS = _flags("!?")
CAPITALS = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
#: The first byte of each character that belongs to a word.
CHARACTERS = tb.IN_WORD & ((np.arange(256) & 0xC0) != 0x80)


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which repeat an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    often = again.copy()
    often[order[:-1][same]] = True
    return often, again


def _count_block(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    rows = len(offsets) - 1
    starts = tb.word_starts(data, offsets)
    n_words = tb.per_row(starts, offsets)
    salt = tb.mix(np.arange(1, rows + 1, dtype=np.uint64))  # keeps equal words of different texts apart
    row = np.repeat(np.arange(rows), n_words)
    words = tb.span_hashes(data, starts, tb.WORD_CODES)

    whole = np.flatnonzero(row[2:] == row[:-2]) if len(row) > 2 else np.zeros(0, np.int64)
    first = whole[_repeats(tb.windows(words, 3)[whole] ^ salt[row[whole]])[0]]
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[first + i] = True

    lines = tb.line_starts(data, offsets)
    filled = lines[np.diff(np.searchsorted(starts, np.append(lines, len(data)))) > 0]
    # Lines without a word are left out; what follows them up to the next line must not count.
    hashes = tb.span_hashes(data, lines, tb.LINE_CODES)[np.searchsorted(lines, filled)]
    line_row = np.searchsorted(offsets, filled, "right") - 1
    repeated = np.bincount(line_row[_repeats(hashes ^ salt[line_row])[1]], minlength=rows)
    return [n_words, tb.flagged_per_row(CHARACTERS[data], offsets), tb.flagged_per_row(SYMBOLS[data], offsets), repeated,
            np.bincount(row[covered], minlength=rows), tb.flagged_per_row(CAPITALS[data], offsets),
            tb.flagged_per_row(MARKS[data], offsets)]


def rule_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over each whole text: ``id_col`` and the columns of ``COUNTS``. A null text has none.

    ``n_dup_lines``: lines with a word that equal an earlier line. ``n_repeat_words``: words inside
    three-word windows that occur twice or more in the text.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_count_block(data, offsets) for _, _, data, offsets in tb.text_blocks(batch.column(1))]
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(np.concatenate(c), pa.int64()) for c in zip(*parts, strict=True))], names=["_id", *COUNTS])

    kind = docs.schema[id_col].dataType.simpleString()
    counted = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text")).mapInArrow(
        count, f"_id {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS))
    return counted.withColumnRenamed("_id", id_col)


def _features(counts: pd.DataFrame) -> np.ndarray:
    """What the forest splits on: word length and shares of symbols, capitals and marks.

    Repetition is left to the base rule: a repeated heading is rare, yet no fault.
    """
    c = counts.astype(float)
    words, chars = c["n_words"].clip(lower=1), c["word_chars"].clip(lower=1)
    return np.column_stack([chars / words, c["n_symbols"] / words, c["n_capitals"] / chars, c["n_marks"] / words])


def _usual_path(n: int) -> float:
    """Mean depth of an unsuccessful search in a random binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


@dataclass
class IsolationForest:
    """Trees of random splits, each as arrays over the nodes of a full binary tree."""

    feature: np.ndarray  # tree, node
    split: np.ndarray  # tree, node; infinite where there is no split: all rows go left
    path: np.ndarray  # tree, leaf: path length
    usual: float

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int, sample: int, seed: int) -> IsolationForest:
        random, depth = np.random.default_rng(seed), int(np.ceil(np.log2(max(2, sample))))
        feature = np.zeros((trees, 1 << depth), np.int64)
        split, path = np.full((trees, 1 << depth), np.inf), np.zeros((trees, 1 << depth))
        sample = min(sample, len(rows))
        for tree in range(trees):
            todo = [(1, 0, rows[random.choice(len(rows), sample, replace=False)])]
            while todo:
                node, level, x = todo.pop()
                open_ = np.flatnonzero(x.min(0) < x.max(0)) if len(x) > 1 and level < depth else []
                if not len(open_):
                    path[tree, (node << (depth - level)) - (1 << depth)] = level + _usual_path(len(x))
                    continue
                f = random.choice(open_)
                at = random.uniform(x[:, f].min(), x[:, f].max())
                right = x[:, f] > at
                feature[tree, node], split[tree, node] = f, at
                todo += [(2 * node, level + 1, x[~right]), (2 * node + 1, level + 1, x[right])]
        return cls(feature, split, path, _usual_path(sample))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; the sooner random splits set a row apart, the higher."""
        total, every, leaves = np.zeros(len(rows)), np.arange(len(rows)), self.path.shape[1]
        for feature, split, path in zip(self.feature, self.split, self.path, strict=True):
            node = np.ones(len(rows), np.int64)
            while len(node) and node[0] < leaves:
                node = 2 * node + (rows[every, feature[node]] > split[node])
            total += path[node - leaves]
        return 2 ** (-total / len(self.path) / max(self.usual, 1e-9))


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  min_words: int = 50, max_repeats: float = 0.5, trees: int = 100, sample: int = 256,
                  fit_rows: int = 20_000, lost: float = 0.01, seed: int = 1) -> DataFrame:
    """Rule counts and a verdict per document: ``id_col``, ``COUNTS``, ``base_failed``, ``anomaly``, ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeats`` of them repeated.
    ``labels`` has ``id_col`` and ``label_col`` (1 accepted, 0 rejected). The forest is fitted on
    at most ``fit_rows`` labelled documents, chosen by hash. The threshold is calibrated on all
    labelled documents that pass the base rules: it rejects as many bad ones as it can while it
    loses at most the share ``lost`` of good ones. Without labelled documents only the base rules
    decide. Null and empty texts have no words and fail. Repeated rows are judged alike.
    """
    counts = materialize(rule_statistics(docs, id_col, text_col).withColumn(
        "base_failed", (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeats * F.col("n_words"))))
    known = counts.where(~F.col("base_failed")).join(
        labels.select(id_col, F.col(label_col).alias("_good")).where("_good is not null").distinct(), id_col)
    fit = known.orderBy(F.xxhash64(id_col), id_col).limit(fit_rows).select(*COUNTS).toPandas()
    if fit.empty:
        return counts.select(id_col, *COUNTS, "base_failed", F.lit(None).cast("double").alias("anomaly"), (~F.col("base_failed")).alias("kept"))
    forest = IsolationForest.fit(_features(fit), trees, sample, seed)

    @F.pandas_udf("double")
    def anomaly(columns: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.score(_features(columns)))

    score = anomaly(F.struct(*COUNTS))
    bins = known.select(F.ceil(score * 1000).alias("bin"), "_good").groupBy("bin").agg(
        F.sum((F.col("_good") == 1).cast("long")).alias("good"), F.sum((F.col("_good") != 1).cast("long")).alias("bad")).toPandas()
    scored = counts.withColumn("anomaly", score)
    return scored.select(id_col, *COUNTS, "base_failed", "anomaly",
                         (~F.col("base_failed") & (F.col("anomaly") <= calibrate(bins, lost))).alias("kept"))


def calibrate(bins: pd.DataFrame, lost: float) -> float:
    """The highest score that rejects as many bad rows as can be with at most the share ``lost`` of good ones.

    ``bins``: good and bad rows by score in thousandths, rounded up. Without bad rows nothing is
    rejected, as then nothing says what is bad.
    """
    if not bins["bad"].sum():
        return 1.0
    bins = bins.sort_values("bin", ascending=False)
    # A threshold just below a bin rejects it and all bins before it.
    allowed = bins[(bins["good"].cumsum() <= lost * bins["good"].sum()) & (bins["bad"] > 0)]
    return float(allowed["bin"].iloc[-1] - 1) / 1000 if len(allowed) else 1.0


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of the corpus: rule counts, base rules and the forest's verdict."""
    judged = judge_quality(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")
