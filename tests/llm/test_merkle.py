"""The Merkle manifest against a plain tree over the same rows. All texts are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ladderlake.llm.merkle import build_manifest, path_digest, verify_documents


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    values = [row[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each node's siblings on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for path, i in zip(paths, at, strict=True):
            run, place = runs[i // fanout], i % fanout
            path.append(("".join(run[:place]), "".join(run[place + 1 :])))
        nodes, at = [digest(*run) for run in runs], [i // fanout for i in at]
    return nodes[0], paths


@pytest.mark.parametrize(("fanout", "sizes"), [(8, {"en": 513, "de": 9, None: 1, "é": 8, "z": 64}), (2, {"en": 70, "a": 1, "b": 2, "c": 17}), (8, {"en": 1})])
def test_manifest_matches_a_plain_tree(spark, fanout, sizes):
    rows = [(100_000 * g + 7 * i, f"Text {i} É" if i % 5 else None, lang, f"s{i % 3}" if i % 2 else None, i if i % 4 else None, "x")
            for g, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, node string")
    groups = {}
    for row in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        groups.setdefault(row["lang"], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf(r) for r in groups[g]], fanout) for g in order}
    root, upper = plain_tree([trees[g][0] for g in order], fanout)
    expected = {r["doc_id"]: (leaf(r), trees[g][0], root, path + upper[k])
                for k, g in enumerate(order) for r, path in zip(groups[g], trees[g][1], strict=True)}
    manifest = build_manifest(docs, fanout=fanout)
    found = {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], [tuple(p) for p in r["path"]]) for r in manifest.collect()}
    assert found == expected
    proofs = {r["doc_id"]: r["proof"] for r in manifest.select("doc_id", path_digest(F.col("path")).alias("proof")).collect()}
    assert proofs == {i: digest(*(a + b for a, b in path)) for i, (*_, path) in expected.items()}


def test_changed_and_missing_documents_are_not_verified(spark):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("Some text").alias("text"), F.lit("en").alias("lang"),
                                   F.lit("s").alias("source"), F.lit(9).alias("n_chars"))
    copy = docs.where("doc_id != 5").withColumn("text", F.when(F.col("doc_id") == 7, "some text").otherwise(F.col("text")))
    checked = {r["doc_id"]: r for r in verify_documents(build_manifest(docs), copy).collect()}
    assert {i for i, r in checked.items() if not r["verified"]} == {5, 7}
    assert checked[5]["folded_root"] is None and checked[7]["folded_root"] not in (None, checked[7]["root"])


def test_manifest_of_odd_and_no_rows(spark, odd_docs, no_docs):
    odd = odd_docs.withColumnRenamed("size", "n_chars")
    assert build_manifest(odd).count() == odd.count()
    assert verify_documents(build_manifest(odd), odd).where("not verified").count() == 0
    assert build_manifest(no_docs.withColumnRenamed("size", "n_chars")).count() == 0
