"""URL filters: listed rules first, then the ratio of two character language models.

The URLs that the rules accept and reject teach one smoothed Markov model each. A URL that no
rule fits is judged by how much better the first model predicts its characters than the second.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.llm import bytes as tb
from ladderlake.llm.line_dedup import CAPITALS
from ladderlake.session import table_path


@dataclass(frozen=True)
class Rule:
    """A host with all its subdomains, and the start of the path (empty or from its first ``/``)."""

    verdict: str
    site: str

    @property
    def host(self) -> str:
        return self.site.partition("/")[0]

    @property
    def path(self) -> str:
        return self.site[len(self.host) :]


RULES = (Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "example.org/en/1"), Rule("allow", "com/fr/"), Rule("block", "com/de/"))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z as a-z; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, CAPITALS.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as ``struct<verdict, site>``; null if none does."""
    found = F.lit(None).cast("struct<verdict:string,site:string>")
    for rule in sorted(rules, key=lambda r: len(r.site)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.site).alias("site"))).otherwise(found)
    return found


def _contexts(urls: pa.Array, order: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of URLs: rows' offsets, each byte's row, and for each byte and context length the
    slots of the context and of the context with the byte (``order + 1`` rows)."""
    for _, _, data, offsets in tb.text_blocks(urls):
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        place = np.arange(len(data)) - offsets[row] if len(data) else row
        codes = tb.LINE_CODES[data]
        before = np.full((order + 1, len(data)), np.uint64(1))
        for n in range(1, order + 1):
            # Places before a URL's start count as a character of their own.
            earlier = np.where(place >= n, np.concatenate([np.zeros(n, np.uint64), codes])[: len(codes)], np.uint64(7))
            before[n] = tb.mix(before[n - 1] * np.uint64(0x9E3779B97F4A7C15) + earlier)
        shift = np.uint64(64 - bits)
        yield offsets, row, (tb.mix(before) >> shift).astype(np.intp), (tb.mix(before ^ codes) >> shift).astype(np.intp)


def count_characters(urls: DataFrame, order: int, bits: int) -> DataFrame:
    """``accepted, kind, slot, n`` from ``url, accepted``: how often each context and each character in it occur."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros((2, 2, 1 << bits), np.int64)
        for batch in batches:
            for label in (0, 1):
                for _, _, *slots in _contexts(batch.column(0).filter(pa.array(np.array(batch.column(1)) == label)), order, bits):
                    for kind, found in enumerate(slots):
                        n[label, kind] += np.bincount(found.ravel(), minlength=1 << bits)
        found = np.nonzero(n)
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in found), pa.array(n[found])], names=["accepted", "kind", "slot", "n"])

    return urls.select("url", F.col("accepted").cast("int")).mapInArrow(count, "accepted long, kind long, slot long, n long").groupBy(
        "accepted", "kind", "slot").agg(F.sum("n").alias("n"))


def log_ratio(urls: pa.Array, counts: np.ndarray, order: int, bits: int) -> np.ndarray:
    """Mean over a URL's bytes of log P(byte | accepted) - log P(byte | rejected); 0 for an empty one.

    A context's estimate is its own count mixed with the next shorter context's estimate, which
    weighs as much as ``strength`` occurrences, so unseen contexts leave the word to shorter ones.
    """
    strength, out = 2.0, []
    for offsets, row, context, character in _contexts(urls, order, bits):
        total = np.zeros(len(offsets) - 1)
        for sign, (seen, with_byte) in ((-1, counts[0]), (1, counts[1])):
            p = np.full(len(row), 1 / 256)
            for n in range(order + 1):
                # A shared slot may count a byte more often than its context.
                hits = np.minimum(with_byte[character[n]], seen[context[n]])
                p = (hits + strength * p) / (seen[context[n]] + strength)
            total += sign * np.bincount(row, np.log(p), minlength=len(total))
        out.append(total / np.maximum(1, np.diff(offsets)))
    return np.concatenate(out) if out else np.zeros(0)


def calibrate(bins: pd.DataFrame) -> float:
    """The log ratio that splits labelled URLs best: the mean of both classes' shares on their side is highest.

    ``bins``: ``bin`` (thousandths), ``accepted``, ``n``. 0 unless there are URLs of both classes.
    """
    table = bins.pivot_table(index="bin", columns="accepted", values="n", aggfunc="sum", fill_value=0).sort_index()
    if table.shape[1] < 2:
        return 0.0
    below = table.cumsum() / table.sum()
    gain = below[0] - below[1]
    best = np.flatnonzero(gain.to_numpy() >= gain.max() - 1e-12)[0]
    after = table.index[min(best + 1, len(table) - 1)]
    return (table.index[best] + after) / 2000


def filter_urls(pages: DataFrame, url_col: str = "url", rules: tuple[Rule, ...] = RULES, order: int = 5, bits: int = 18) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``log_ratio`` to ``pages``.

    The longest fitting rule decides (``rule`` names it). Where none fits, the verdict is ``allow``
    if the URL's ``log_ratio`` reaches the threshold, else ``block``. Four fifths of the URLs with
    a rule, chosen by hash, teach the models; the others calibrate the threshold. Null and empty
    URLs fit no rule and are blocked, as nothing speaks for them. Repeated rows count each time.

    The models take the context of up to ``order`` characters. Counts cover all URLs with a rule
    and are hashed into ``2**bits`` slots, which bounds what is collected and broadcast: 8 MB.
    """
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}).withColumn("_rule", rule)
    labelled = judged.where("_rule is not null").select(
        F.col(url_col).alias("url"), (F.col("_rule.verdict") == "allow").alias("accepted"), (F.pmod(F.xxhash64(url_col), F.lit(5)) == 0).alias("calibrates"))
    rows = count_characters(labelled.where("not calibrates"), order, bits).toPandas().to_numpy(np.int64).reshape(-1, 4)
    counts = np.zeros((2, 2, 1 << bits))
    counts[rows[:, 0], rows[:, 1], rows[:, 2]] = rows[:, 3]
    model = pages.sparkSession.sparkContext.broadcast(counts)

    @F.pandas_udf("double")
    def ratio(urls: pd.Series) -> pd.Series:
        return pd.Series(log_ratio(pa.array(urls, pa.string(), from_pandas=True), model.value, order, bits))

    bins = labelled.where("calibrates").select(F.round(ratio("url") * 1000).cast("long").alias("bin"), F.col("accepted").cast("int").alias("accepted")).groupBy(
        "bin", "accepted").agg(F.count("*").alias("n")).toPandas()
    accepted = (F.length(url_col) > 0) & (F.col("log_ratio") >= calibrate(bins))
    return (judged.withColumn("log_ratio", ratio(F.col(url_col)))
            .withColumn("verdict", F.coalesce("_rule.verdict", F.when(accepted, "allow").otherwise("block")))
            .withColumn("rule", F.col("_rule.site")).drop("_rule"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Judge the URL of every crawled page."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "log_ratio")
