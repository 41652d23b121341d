"""Licence statements in texts.

Paragraphs end at blank lines, so that hard-wrapped notices stay whole, and are cut into sentences. A logistic regression over
the word pairs of licence notices assigns each to a licence family or to the unknown class: all other text, learned from the
whole corpus, and notices of licences that are not listed here. Notices and texts kept out of training set the probability that
a family needs. A template of the family then has to confirm it, by the share of its word pairs that the passage has and by the pairs that
set this licence apart. Everything runs in Spark's own functions and estimators.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, NGram, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Usual notices and key sentences of each licence family, with the word pairs that no other licence's notice has.
TEMPLATES = (
    ("MIT", "Released under the MIT License.", "mit license"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.", "associated documentation, without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "apache license"),
    ("Apache-2.0", "You may not use this file except in compliance with the License.", "this file, compliance with"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3.", "gnu general, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", "gnu general, version 3"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2.", "gnu general, version 2"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.", "gnu general, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3.", "lesser general"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3.", "affero general"),
    ("BSD", "Released under the BSD License.", "bsd license"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.", "binary forms, without modification"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mozilla public"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0.", "by 4"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "attribution 4"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0.", "by sa"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "attribution sharealike"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.", "by nc, nc 4"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "attribution noncommercial, noncommercial 4"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0.", "cc0 1"),
    ("Proprietary", "All rights reserved.", "rights reserved"),
)
FAMILIES = tuple(dict.fromkeys(family for family, _, _ in TEMPLATES))
#: Licences that belong to no family above. Every third is kept out of training, to set the threshold.
UNLISTED = (
    "Eclipse Public License, Version 1.0", "Boost Software License, Version 1.0", "Artistic License 2.0", "European Union Public Licence, version 1.2",
    "ISC License", "zlib License", "SIL Open Font License, Version 1.1", "Common Development and Distribution License", "Microsoft Public License",
    "PostgreSQL License", "Open Software License 3.0", "Academic Free License, version 3.0", "CeCILL License, version 2.1", "Server Side Public License, version 1",
    "Business Source License 1.1", "Python Software Foundation License, Version 2", "IBM Public License, Version 1.0", "Unlicense",
)
#: Sentences in which a licence is named.
FRAMES = ("Licensed under the %s.", "Released under the %s.", "This work is licensed under the %s.", "This program is distributed under the terms of the %s.")
#: Share of held-out texts of the unknown class that may exceed the threshold.
FALSE_ALARMS = 0.001
_NOT_WORD = r"[^\p{L}\p{N}]+"
_BLANK_LINE = r"\n[ \t\r]*\n\s*"
#: White space after the end of a sentence, but not after an abbreviation such as "v."
_SENTENCE = r"(?<=[.!?])(?<!\b\p{L}\.)\s+"


def _pairs(text: str) -> list[str]:
    words = re.findall(r"[a-z0-9]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def _passages(docs: DataFrame) -> DataFrame:
    sentences = F.flatten(F.transform(F.split("text", _BLANK_LINE), lambda paragraph: F.split(paragraph, _SENTENCE)))
    return docs.select("doc_id", F.posexplode(sentences).alias("passage", "line"))


def _similarity(pairs: Column, family: str | None = None) -> Column:
    """The largest share of a template's word pairs among ``pairs``, of templates whose own pairs are all there."""
    alike = [F.lit(0.0)]
    for name, text, marks in TEMPLATES:
        if family in (None, name):
            own = _pairs(text)
            marked = F.size(F.array_intersect(pairs, F.array(*map(F.lit, marks.split(", "))))) == marks.count(",") + 1
            alike.append(F.when(marked, F.size(F.array_intersect(pairs, F.array(*map(F.lit, own)))) / len(own)).otherwise(0.0))
    return F.greatest(*alike, F.lit(0.0))


def train(docs: DataFrame, min_similarity: float = 0.6) -> tuple[PipelineModel, float]:
    """A classifier of ``line`` into 0 for the unknown class and i + 1 for ``FAMILIES[i]``, and the probability that a family needs.

    Other text is learned from all different passages of ``docs``; those that a template confirms are left out. A fifth of it
    and a third of the unlisted licences are held out to set the threshold. The classifier sees only the word pairs that
    notices have, so passages with the same ones are one example that weighs as much as all of them.
    """
    spark: SparkSession = docs.sparkSession
    listed = [(FAMILIES.index(family) + 1.0, text, False) for family, text, _ in TEMPLATES]
    unlisted = [(0.0, frame % name, i % 3 == 2) for i, name in enumerate(UNLISTED) for frame in FRAMES]
    vocabulary = sorted({pair for _, text, held_out in listed + unlisted if not held_out for pair in _pairs(text)})
    words = RegexTokenizer(inputCol="line", outputCol="words", pattern=_NOT_WORD)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    known = F.array_sort(F.array_distinct(F.filter("pairs", lambda pair: pair.isin(vocabulary)))).alias("pairs")

    lines = pairs.transform(words.transform(_passages(docs).filter("line <> ''")))
    different = lines.select(known, F.xxhash64("line").alias("line")).distinct()
    held_out = (F.pmod("line", F.lit(5)) == 0).alias("held_out")
    # kept before the filter, which Spark would else apply to every passage
    kinds = different.groupBy("pairs", held_out).agg(F.count("*").cast("double").alias("weight")).cache()
    other = kinds.filter(_similarity(F.col("pairs")) < min_similarity)
    amount = max(1.0, other.agg(F.sum("weight")).first()[0] or 0.0)
    notices = pairs.transform(words.transform(spark.createDataFrame(listed + unlisted, "label double, line string, held_out boolean")))
    weight = F.when(F.col("label") > 0, amount / (4.0 * len(listed))).otherwise(amount / (4.0 * len(unlisted)))
    examples = other.select(F.lit(0.0).alias("label"), "pairs", "held_out", "weight").union(notices.select("label", known, "held_out", weight.alias("weight")))

    features = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="pairs", outputCol="features").setBinary(True)
    regression = LogisticRegression(weightCol="weight", family="multinomial", regParam=1e-4, maxIter=40, standardization=False)
    model = Pipeline(stages=[features, regression]).fit(examples.filter("NOT held_out").coalesce(4))
    unknown = model.transform(examples.filter("held_out")).select((1 - vector_to_array("probability")[0]).alias("p"), F.ceil("weight").alias("n"))
    threshold = unknown.agg(F.percentile("p", 1 - FALSE_ALARMS, F.col("n"))).first()[0]
    kinds.unpersist()
    return PipelineModel([words, pairs, *model.stages]), float(threshold)


def find_licenses(docs: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """One row for each sentence of ``docs`` (doc_id, text) that states a licence.

    ``passage`` counts a text's sentences from 0. ``family`` is the classifier's and ``probability`` that of any licence at all;
    passages below the calibrated threshold are of unknown kind and have no row. ``similarity`` is the share of the best template's
    word pairs that the passage has, 0 if it lacks those that set the licence apart, and ``confirmed`` whether it is at least
    ``min_similarity``. Null and empty texts have no rows, and equal rows of ``docs`` have theirs each.
    """
    docs = docs.select("doc_id", "text")
    model, threshold = train(docs, min_similarity=min_similarity)
    licence = 1 - vector_to_array("probability")[0]
    found = model.transform(_passages(docs)).filter((F.col("prediction") > 0) & (licence > threshold))
    family = F.get(F.array(*map(F.lit, ("", *FAMILIES))), F.col("prediction").cast("int"))
    rows = found.select("doc_id", "passage", "line", "pairs", family.alias("family"), licence.alias("probability"))
    alike = F.coalesce(*(F.when(F.col("family") == name, _similarity(F.col("pairs"), name)) for name in FAMILIES))
    rows = rows.withColumn("similarity", alike)
    return rows.select("doc_id", "passage", "family", "probability", "similarity", (F.col("similarity") >= min_similarity).alias("confirmed"), F.col("line").alias("text"))
