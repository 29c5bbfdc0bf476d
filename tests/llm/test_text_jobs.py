"""Operators on texts against plain Python versions, with odd rows. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ladderlake.llm import bytes as tb
from ladderlake.llm.language_id import identify_language
from ladderlake.llm.licenses import scan_licences
from ladderlake.llm.line_dedup import drop_shared_lines
from ladderlake.llm.mixing import mix_sources, repeat_taken
from ladderlake.llm.ngram_join import link_similar
from ladderlake.llm.quality import calibrate, judge_quality, rule_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab\u00e9\u2003\U0001f600 \t\n\x0b\x0c\r\x1c", max_size=30)), max_size=8))
def test_words_on_joined_bytes_are_those_of_each_text(texts):
    data, offsets = tb.joined_bytes(pa.array(texts, pa.string()))
    starts = tb.word_starts(data, offsets)
    expected = [words(t) for t in texts]
    assert tb.per_row(starts, offsets).tolist() == [len(w) for w in expected]
    hashes = tb.span_hashes(data, starts, tb.WORD_CODES).tolist()
    by_word = dict(zip([w for ws in expected for w in ws], hashes, strict=True))
    assert [by_word[w] for ws in expected for w in ws] == hashes and len(set(hashes)) == len(by_word)


def rule_counts(text: str | None) -> tuple[int, ...]:
    w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
    triples = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    n, covered = Counter(triples), set()
    for i, triple in enumerate(triples):
        if n[triple] > 1:
            covered |= {i, i + 1, i + 2}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_rule_statistics_match_plain_counts(odd_docs):
    found = {r["doc_id"]: r for r in rule_statistics(odd_docs).collect()}
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in odd_docs.collect():
        assert tuple(found[row["doc_id"]][c] for c in columns) == rule_counts(row["text"])


def test_forest_rejects_junk_it_has_not_seen_and_keeps_prose(spark, tables, no_docs, odd_docs):
    docs = spark.read.parquet(f"{tables}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{tables}/sf0.1/labels.parquet")
    judged = judge_quality(docs, labels.where("doc_id % 2 = 0")).where("not base_failed").join(labels.where("doc_id % 2 = 1"), "doc_id")
    kept = {r["quality"]: r["kept"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.1
    assert judge_quality(no_docs, labels).count() == 0
    assert {r["kept"] for r in judge_quality(odd_docs, labels.limit(0)).collect() if r["n_words"] < 50} == {False}


def test_threshold_rejects_no_good_row_for_nothing():
    bins = lambda *rows: pd.DataFrame(rows, columns=["bin", "good", "bad"])
    assert 0.6 <= calibrate(bins((597, 10, 0), (600, 990, 0), (900, 0, 50)), 0.01) < 0.9
    assert calibrate(bins((500, 985, 0), (600, 10, 40), (700, 5, 20), (800, 1, 9)), 0.01) == 0.699
    assert calibrate(bins((500, 900, 0), (700, 100, 20)), 0.01) == calibrate(bins((500, 900, 0)), 0.01) == 1.0


def test_shared_lines_match_brute_force(spark):
    """Made-up documents with many shared lines, some of them several times in one."""
    rng = random.Random(8)
    pool = [f"{'shared line number' if i % 3 else 'short'} {i} " + "x" * (30 if i % 3 else 2) for i in range(60)]
    made = {i: [rng.choice([str.upper, str, " {}\t".format])(rng.choice(pool)) for _ in range(rng.randint(0, 30))] for i in range(60)}
    key = lambda line: line.strip(" \t\n\x0b\f\r").lower()
    holders = defaultdict(set)
    for i, lines in made.items():
        for line in lines:
            holders[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 40 and len(holders[key(line)]) >= 5 and i != max(holders[key(line)])
    docs = spark.createDataFrame([(i, "\n".join(lines), 1, 2, 3) for i, lines in made.items()], "doc_id long, text string, id int, lost int, _kept int")
    found = drop_shared_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {r["doc_id"]: (r["text"], r["n_dropped"], r["id"], r["lost"], r["_kept"]) for r in found.collect()} == {
        i: ("\n".join(x for x in lines if not gone(i, x)), sum(gone(i, x) for x in lines), 1, 2, 3) for i, lines in made.items()}


def test_documents_that_share_thousands_of_lines(spark):
    text = "\n".join(f"A line of forty characters that is shared, {i}" for i in range(20_000))
    docs = spark.range(6).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    assert {r["doc_id"]: r["n_dropped"] for r in drop_shared_lines(docs).collect()} == dict.fromkeys(range(5), 20_000) | {5: 0}


def test_shared_lines_stay_in_the_largest_id_only(spark, odd_docs, no_docs):
    line = "This line of forty characters is shared by many."
    texts = [f"a{i}\n  {line.upper() if i % 2 else line}\t\nb" for i in range(6)] + [line[:30]] * 6 + [f"{line}{i}" for i in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0]), (None, texts[0])], "doc_id long, text string")
    found = defaultdict(list)
    for row in drop_shared_lines(docs).collect():
        found[row["doc_id"]].append((row["text"], row["n_lines"], row["n_dropped"]))
    assert found[0] == [("a0\nb", 3, 1)] * 2 and found[4] == [("a4\nb", 3, 1)] and found[5] == [(texts[5], 3, 0)]
    assert found[None] == [(texts[0], 3, 0)] and all(found[i] == [(texts[i], 1, 0)] for i in range(6, 18))
    assert {r["doc_id"]: r["text"] for r in drop_shared_lines(odd_docs).collect()} == {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    assert drop_shared_lines(no_docs).count() == 0


def test_language_of_unseen_texts_and_odd_ones(spark, odd_docs, no_docs):
    rng, syllables = random.Random(1), {"x": ["ka", "to", "mi"], "y": ["schu", "ber", "ung"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30))
    labelled = spark.createDataFrame([(text(lang), lang) for lang in "xy" * 30], "text string, lang string")
    unseen = spark.createDataFrame([(text(lang), lang) for lang in "xy" * 30], "text string, truth string")
    rows = identify_language(unseen, labelled).collect()
    assert all(r["lang_pred"] == r["truth"] and 0.9 < r["score"] <= 1 for r in rows)
    odd = identify_language(odd_docs, labelled).collect()
    assert all((r["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", r["text"] or "")) for r in odd)
    assert {r["lang_pred"] for r in identify_language(odd_docs, labelled.limit(0)).collect()} == {"und"}
    assert identify_language(no_docs, labelled).count() == 0


def test_mix_takes_each_target_exactly(spark, odd_docs, no_docs):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(0, 50), rng.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(500)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    by_source = defaultdict(list)
    for row in mixed.collect():
        by_source[row["source"]].append(row)
        assert row["size"] == len(words(row["text"])) and row["taken"] <= 3 * row["size"]
    for part in by_source.values():
        assert abs(sum(r["taken"] for r in part) - part[0]["target"]) <= 0.5
        assert part[0]["source_size"] == sum(r["size"] for r in part)
    total = sum(len(words(t)) for _, t, _ in rows)
    assert sum(p[0]["target"] for p in by_source.values()) == pytest.approx(total)
    assert sum(len(words(r["text"])) for r in repeat_taken(mixed).collect()) == sum(r["taken"] for r in mixed.collect())
    assert mix_sources(odd_docs).count() == odd_docs.count() and mix_sources(no_docs).count() == 0
    repeat_taken(mix_sources(odd_docs)).collect()


def test_near_duplicate_groups_match_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(11)
    texts = []
    for _ in range(25):
        base = rng.choices([f"w{i}" for i in range(300)], k=rng.randint(1, 120))
        for _ in range(rng.randint(1, 8)):
            copy = [rng.choice("XYZ") if rng.random() < rng.choice([0, 0.01, 0.04]) else w for w in base]
            texts.append(" ".join(copy).title() if rng.random() < 0.3 else "\n".join(copy))
    texts += [None, "", texts[0]]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in (words((t or "").lower()) for t in texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: r for r in link_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tile_cost=8000).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    odd = {r["doc_id"]: r["component_id"] for r in link_similar(odd_docs).collect()}
    assert odd[5] == 4 and all(odd[i] == i for i in odd if i != 5) and link_similar(no_docs).count() == 0


def test_licence_grants_are_found_and_talk_of_licences_is_not(spark, odd_docs, no_docs):
    rows = [(1, "Some prose.\nReleased under the MIT License."), (2, "licensed under the apache license version 2.0"), (3, "She was put under the table, version 2."),
            (4, "His licence to drive was taken away."), (5, "This work is licensed under the GNU General Public License, version 3.")]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in found} == {(1, 1, "mit"), (2, 0, "apache"), (5, 0, "gpl")}
    assert scan_licences(odd_docs).count() == 0 and scan_licences(no_docs).count() == 0


def test_usual_licence_wordings_are_found_wherever_they_stand(spark):
    """Texts made up around the usual notices: long, wrapped, within prose, and two in one."""
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
           "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
           "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so.")
    gpl = ("Tool.\n\n# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
           "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\nBye.")
    prose = "We walked along the river and spoke of many things. " * 50
    texts = [mit, "Copyright 2020 Jane Doe. Released under the MIT License.", gpl, f"{prose}This text is available under the MIT license. {prose}",
             "This project is licensed under the MIT License - see the LICENSE.md file for details.",
             "Dual-licensed: use it under the MIT license or under the Apache License, Version 2.0.",
             "The MIT license is short. People under the age of ten need no licence.", "Released under the Artistic License."]
    found = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in found) == [
        (0, 0, "mit"), (1, 0, "mit"), (2, 2, "gpl"), (3, 0, "mit"), (4, 0, "mit"), (5, 0, "apache"), (5, 0, "mit")]


def test_licences_in_other_wordings_and_whole_licence_texts(spark):
    """Made-up notices in wordings that no template has, and a licence text whose one paragraph has 60 lines."""
    long = "\n".join(["The software below was written by many people who are named in the file"] * 60)
    texts = ["Feel free to copy this under the MIT license, which we like.", "All code here is distributed under the Apache License, Version 2.0, unless noted.",
             "The parser may be used under the terms of the Mozilla Public License.", f"{long}\nand it is released under the MIT License.",
             "MIT License\n\nCopyright (c) 2020 Jane Doe\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and "
             "associated documentation files (the \"Software\"), to deal\nin the Software without restriction.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\"."]
    found = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in found) == [(0, 0, "mit"), (1, 0, "apache"), (2, 0, "mpl"), (3, 0, "mit"), (4, 4, "mit")]


def test_windows_differ_by_order():
    a = np.arange(1, 6, dtype=np.uint64)
    assert tb.windows(a, 5)[0] != tb.windows(a[::-1], 5)[0] and len(tb.windows(a, 6)) == 0
