"""Licence scans: a classifier looks for licence grants in every paragraph, and templates confirm what it finds.

Everything runs on DataFrame functions and Spark ML, without Python code in the tasks.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.operators.joins import materialize
from ladderlake.session import table_path

NO_LICENCE = "none"
#: Wordings and whole paragraphs by which works are put under a licence, by family; each has three words or more.
TEMPLATES = {
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Licensed under MIT.",
        "Under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
        " (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,"
        " subject to the following conditions:",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License 2.0.",
        "Licensed under the Apache 2.0 license.",
        "Under the Apache License.",
        "Under the terms of the Apache License.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."
        " You may obtain a copy of the License at",
    ),
    "gpl": (
        "Under the GNU General Public License.",
        "Under the GNU Lesser General Public License.",
        "Under the GNU Affero General Public License.",
        "Under the terms of the GNU General Public License.",
        "Under the GNU GPL.",
        "Licensed under the GPL.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "bsd": (
        "Licensed under the BSD 3-Clause License.",
        "Licensed under the BSD 2-Clause License.",
        "Released under the BSD license.",
        "Under the terms of the BSD license.",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "mpl": (
        "Under the Mozilla Public License.",
        "Under the terms of the Mozilla Public License.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "creative commons": (
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-ND 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "Under a Creative Commons Attribution license.",
        "Under a Creative Commons license.",
        "Under the Creative Commons Attribution license.",
    ),
}


def with_grams(rows: DataFrame) -> DataFrame:
    """Adds ``grams``: all runs of three words in ``text``, in lower case and without punctuation."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return NGram(n=3, inputCol="_words", outputCol="grams").transform(rows.withColumn("_words", words)).drop("_words")


def template_table(spark: SparkSession, templates: dict[str, tuple[str, ...]]) -> DataFrame:
    """``family, grams``: a row for each template."""
    rows = [(family, text) for family, texts in templates.items() for text in texts]
    return with_grams(spark.createDataFrame(rows, "family string, text string")).select("family", F.array_distinct("grams").alias("grams"))


def paragraphs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``_id, paragraph, text`` of every paragraph; ``paragraph`` is its first line, from 0.

    A line of 40 to 120 characters that doesn't end a sentence or a table row goes on in the next line,
    unless that has no letter or digit.
    """
    def starts(line: Column, i: Column) -> Column:
        before = F.rtrim(F.get("_lines", i - 1), F.lit(" \t\r"))
        return (i == 0) | ~F.char_length(before).between(40, 120) | F.right(before, F.lit(1)).isin(*".!?:;|") | ~line.rlike(r"[\p{L}\p{N}]")

    lines = docs.select(F.col(id_col).alias("_id"), F.split(F.col(text_col).cast("string"), "\n").alias("_lines"))
    started = lines.withColumn("_starts", F.array_compact(F.transform("_lines", lambda line, i: F.when(starts(line, i), i))))
    end = lambda k: F.coalesce(F.get("_starts", k + 1), F.size("_lines"))
    return started.select("_id", F.inline(F.transform("_starts", lambda first, k: F.struct(
        first.alias("paragraph"), F.array_join(F.slice("_lines", first + 1, end(k) - first), "\n").alias("text")))))


def _half(grams: str, side: int) -> Column:
    """About half of the n-grams, by hash; an even side and the next one share none."""
    return F.filter(grams, lambda g: F.pmod(F.xxhash64(g, F.lit(side // 2)), F.lit(2)) == side % 2)


def train_classifier(examples: DataFrame, templates: DataFrame) -> PipelineModel:
    """Sparse logistic regression from n-grams to a licence family or none.

    Templates teach the families, each also with half of its n-grams missing in several ways, so
    that cut and reworded grants are known; ``examples`` (``grams``) teach what is no licence.
    """
    taught = templates.select("family", F.explode(F.array("grams", *(_half("grams", side) for side in range(8)))).alias("grams")).where(F.size("grams") > 0).unionByName(
        examples.select(F.lit(NO_LICENCE).alias("family"), "grams"))
    # Only n-grams of templates are features: all others say nothing for a family.
    known = CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=1, vocabSize=1 << 16).fit(templates)
    return Pipeline(stages=[StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc"), known,
                            LogisticRegression(regParam=1e-3, elasticNetParam=0.0, maxIter=50, family="multinomial")]).fit(taught)


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: dict[str, tuple[str, ...]] | None = None,
                  example_docs: int = 200, lost: float = 0.01, least_shared: float = 0.6) -> DataFrame:
    """Paragraphs that grant a licence: ``id_col``, ``paragraph`` (its first line, from 0), ``text``, ``family``, ``probability``.

    A paragraph is a line of the text, or several if it is wrapped. Every one is classified by its
    runs of three words. ``probability`` is that of a family against no licence, so a paragraph that
    names several families gives a row for each. Below a threshold a family is unknown. The threshold
    is calibrated on wordings that the classifier hasn't seen, templates with half of their runs
    missing: all but the share ``lost`` of them reach it. A family found is confirmed if the
    paragraph, however long, holds at least ``least_shared`` of the runs of one of its templates,
    among them one that no other family has.

    What is no licence is learnt from the paragraphs of at most ``example_docs`` documents, the
    first by hash, that no template confirms. Null and empty texts have no licence. Rows with a null
    id are scanned too. Repeated rows give repeated paragraphs.
    """
    known = template_table(docs.sparkSession, templates or TEMPLATES)
    templates_of = {f: [row["grams"] for row in rows] for f, rows in groupby(known.orderBy("family").collect(), lambda row: row["family"])}
    families_of = Counter(g for several in templates_of.values() for g in {g for grams in several for g in grams})

    def holds(template: list[str]) -> Column:
        own = F.array(*[F.lit(g) for g in template if families_of[g] == 1])
        return F.arrays_overlap("grams", own) & (F.size(F.array_intersect("grams", F.array(*map(F.lit, template)))) >= least_shared * len(template))

    confirmed = {f: reduce(or_, [holds(g) for g in several if any(families_of[x] == 1 for x in g)], F.lit(False)) for f, several in templates_of.items()}
    # Stored, as the training reads them many times.
    first = materialize(docs.select(id_col, text_col).orderBy(F.xxhash64(id_col), id_col).limit(example_docs))
    examples = with_grams(paragraphs(first, id_col, text_col)).where(~reduce(or_, confirmed.values()))
    labels, *stages = train_classifier(examples, known).stages
    none = labels.labels.index(NO_LICENCE) if NO_LICENCE in labels.labels else None

    def classified(rows: DataFrame) -> DataFrame:
        """Adds ``_odds``: the probability of each label against no licence."""
        rows = reduce(lambda df, stage: stage.transform(df), stages, rows).withColumn("_p", vector_to_array("probability"))
        return rows.withColumn("_odds", F.transform("_p", lambda p: p / (p + F.get("_p", F.lit(none)))) if none is not None else F.col("_p"))

    def odds(family: str) -> Column:
        return F.get("_odds", F.lit(labels.labels.index(family)))

    halves = known.select("family", F.explode(F.array(*[_half("grams", s) for s in (100, 101)])).alias("grams")).where(F.size("grams") > 0)
    own = reduce(lambda so_far, f: F.when(F.col("family") == f, odds(f)).otherwise(so_far), templates_of, F.lit(None))
    threshold = classified(halves).agg(F.percentile(own, F.lit(lost))).first()[0]
    found = F.array(*[F.when((odds(f) >= threshold) & holds_one, F.struct(F.lit(f).alias("family"), odds(f).alias("probability")))
                      for f, holds_one in confirmed.items()])
    return classified(with_grams(paragraphs(docs, id_col, text_col))).select(F.col("_id").alias(id_col), "paragraph", "text", F.inline(F.array_compact(found)))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences granted in each document that grants any: families, and the paragraphs naming them."""
    found = scan_licences(spark.read.parquet(table_path(root, "documents")))
    return found.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("family")).alias("licences"), F.array_sort(F.collect_set("paragraph")).alias("paragraphs"),
        F.min("probability").alias("least_probability"))
