"""Licence statements in texts.

A text is read in overlapping windows of words, whatever its lines, so that a notice is found when it is
wrapped over several lines and when it stands amid prose. Logistic regression over word n-grams tells which
licence family a window belongs to; an L1 penalty leaves it few weights. What is no licence is learned from ordinary
windows of the corpus, and what is an unknown licence from statements that name invented ones. A family that isn't
likely enough is unknown, too; that limit is set on examples the model hasn't seen. A comparison with the family's known
wording then confirms a prediction or leaves it unconfirmed.
"""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NONE, UNKNOWN = "none", "unknown"
#: Words in a window, and from one window to the next. A notice of up to 12 words lies whole in one.
WINDOW_WORDS, STEP_WORDS = 24, 12

#: Well-known wording of notices, by licence family.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
        "Use of this source code is governed by a BSD-style license",
        "Released under the BSD License",
    ],
    "creative_commons": [
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "either version 2 of the License, or (at your option) any later version",
        "You should have received a copy of the GNU General Public License along with this program",
    ],
    "mit": [
        "Released under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ],
    "mozilla": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at the license site",
    ],
    "public_domain": [
        "This is free and unencumbered software released into the public domain",
        "Placed in the public domain by its author",
        "To the extent possible under law, the author has waived all copyright and related rights",
    ],
    "reserved": [
        "All rights reserved",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
    ],
}
#: Made-up sentences that use the same words in other senses.
OTHER_SENSES = [
    "He lost his driving license last year and took the bus",
    "The public library opened a new branch in the old town",
    "They asked for permission to land and it was granted",
    "Human rights and the law were the subject of the lecture",
    "The software was slow and the file would not open",
    "Fishing license fees went up in the northern lakes",
    "The company copied the design and later released a version of its own",
    "A copyright dispute between two painters reached the court",
    "The warranty covers the battery for two years",
    "Conditions on the road were poor and the source of the noise was unknown",
]
#: Names and identifiers of licences, by family.
NAMES = {
    "apache": ["Apache License 2.0", "Apache-2.0", "Apache 2.0 license", "Apache Software License"],
    "bsd": ["BSD License", "BSD-3-Clause", "BSD-2-Clause", "3-clause BSD license", "new BSD license"],
    "creative_commons": ["CC BY 4.0", "CC-BY-SA 4.0", "CC BY-NC-ND 3.0", "Creative Commons Attribution-ShareAlike License"],
    "gpl": ["GPLv3", "GPLv2", "GPL-3.0-or-later", "GPL version 2", "GNU GPL", "LGPL", "LGPL-2.1", "AGPL-3.0", "GNU Lesser General Public License"],
    "mit": ["MIT License", "MIT/X11 license", "Expat license (MIT)", "MIT-licensed code"],
    "mozilla": ["MPL-2.0", "MPL 2.0", "Mozilla Public License 2.0"],
    "public_domain": ["CC0 1.0 Universal", "CC0-1.0", "the Unlicense", "Public Domain Dedication"],
}
#: Sentences that name a licence.
NAMED_IN = [
    "Released under the {}", "Licensed under {}", "SPDX-License-Identifier: {}", "License: {}", "{}", "published under the {}",
    "This project is distributed under the terms of the {}", "The code is available under the {}", "{} licensed", "see LICENSE for the {}",
]
#: Ordinary windows of the corpus that are learned from.
PROSE_WINDOWS = 2000
EXAMPLES_PER_FAMILY = 150
CONFIRMED_FROM = 0.6
KEPT_SHARE = 0.98


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _windows(words: str) -> Column:
    """Overlapping windows; the last one ends with the text."""
    starts = f"sequence(0, greatest(size({words}) - {STEP_WORDS} - 1, 0), {STEP_WORDS})"
    return F.expr(f"transform({starts}, i -> struct(i AS start, slice({words}, i + 1, {WINDOW_WORDS}) AS words))")


def _grams(words: Column) -> Column:
    """Single words and pairs of neighbours."""
    pairs = F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.filter(pairs, lambda pair: F.contains(pair, F.lit(" "))))


def _wordings(family: str) -> list[str]:
    return TEMPLATES.get(family, []) + NAMES.get(family, [])


def _similarity(family: str) -> Column:
    """Words and pairs that ``grams`` shares with the family's wording, as a share of the shorter of the two."""
    known = [F.array_distinct(_grams(_words(F.lit(text)))) for text in _wordings(family)]
    shares = [F.size(F.array_intersect("grams", k)) / F.least(F.size(F.array_distinct("grams")), F.size(k)) for k in known]
    return F.greatest(*shares)


def training_examples(prose: list[str], per_family: int = EXAMPLES_PER_FAMILY) -> list[tuple[str, str]]:
    """``(text, family)``: notices with words left out and ordinary ``prose`` around them, and the prose itself."""
    draw = random.Random(11)

    def invented() -> str:
        name = "".join(draw.choice("bcdfghklmnprstvw") + draw.choice("aeiou") for _ in range(draw.randint(1, 3)))
        return draw.choice(["{} License", "{} Public License", "{} Software License 1.0", "{} License version 2"]).format(name)

    examples = [(text, NONE) for text in prose + OTHER_SENSES * 20]
    for family in [*TEMPLATES, UNKNOWN]:
        for number in range(per_family):
            wording = draw.choice(TEMPLATES[family]) if family in TEMPLATES and (number % 2 or family not in NAMES) else None
            name = draw.choice(NAMES[family]) if family in NAMES else invented()
            words = (wording or draw.choice(NAMED_IN).format(name)).split()
            if wording and number % 4 == 3:
                words = [w for w in words if draw.random() > 0.12]
            if number % 5 == 1:
                words = ["Copyright", "(c)", str(draw.randrange(1990, 2030)), "Example", "Authors.", *words]
            if prose and number % 3:
                around, cut = draw.choice(prose).split(), draw.randint(0, 12)
                words = [*around[:cut], *words, *around[cut:]][:WINDOW_WORDS]
            examples.append((" ".join(words), family))
    return examples


@dataclass(frozen=True)
class LicenseModel:
    vocabulary: CountVectorizerModel
    regression: LogisticRegressionModel
    families: list[str]
    #: Texts without any of these words hold no licence; None if that can't be said.
    telling: list[str] | None
    #: A family less likely than this is unknown.
    least: float

    def classify(self, windows: DataFrame) -> DataFrame:
        """Adds ``family`` and its ``probability`` to ``windows (grams)``."""
        scored = self.regression.transform(self.vocabulary.transform(windows))
        chance = F.array_max(vector_to_array("probability"))
        best = F.element_at(F.array(*map(F.lit, self.families)), F.col("prediction").cast("int") + 1)
        return scored.select(*windows.columns, best.alias("family"), chance.alias("chance")).withColumnRenamed("chance", "probability")


def _telling_words(vocabulary: list[str], regression: LogisticRegressionModel, families: list[str], usual: Counter) -> list[str] | None:
    """Words without which no window can be anything but ordinary.

    An ordinary window is ahead of every family from the start. N-grams whose weights can't make up for that, even if
    a window were full of the strongest of them, are set aside; each other one gives a word, of two words the one that
    ordinary windows use less.
    """
    weights, intercepts = regression.coefficientMatrix.toArray(), regression.interceptVector.toArray()
    none = families.index(NONE)
    ahead = intercepts[none] - np.delete(intercepts, none).max()
    speaks = (weights - weights[none]).max(axis=0)
    order = np.argsort(speaks)
    strongest = np.convolve(np.maximum(speaks[order], 0), np.ones(2 * WINDOW_WORDS - 1))[: len(order)]
    needed = order[strongest >= ahead]
    if ahead <= 0:
        return None
    return sorted({min(vocabulary[i].split(" "), key=lambda w: usual[w]) for i in needed})


def fit_licenses(docs: DataFrame, per_family: int = EXAMPLES_PER_FAMILY, prose_windows: int = PROSE_WINDOWS) -> LicenseModel:
    """Learn from known wording and from up to ``prose_windows`` ordinary windows of ``docs (text)``.

    A window close to known wording isn't taken as ordinary. Without texts, only made-up sentences stand for them.
    """
    spark, families = docs.sparkSession, [*TEMPLATES, UNKNOWN, NONE]
    sample = docs.select(_words(F.col("text")).alias("words")).select(F.explode(F.slice(_windows("words"), 1, 4)).alias("w"))
    sample = sample.select(_grams(F.col("w.words")).alias("grams"), F.array_join("w.words", " ").alias("text")).limit(2 * prose_windows)
    ordinary = sample.where(F.greatest(*map(_similarity, TEMPLATES)) < CONFIRMED_FROM)
    prose = [row["text"] for row in ordinary.select("text").limit(prose_windows).collect()]

    rows = [(n, text, float(families.index(family))) for n, (text, family) in enumerate(training_examples(prose, per_family))]
    examples = spark.createDataFrame(rows, "number long, text string, label double").coalesce(1)
    held_out = F.pmod(F.xxhash64("number"), F.lit(4)) == 3
    examples = examples.select(held_out.alias("held_out"), "label", _grams(_words(F.col("text"))).alias("grams")).cache()
    training = examples.where("not held_out")
    vocabulary = CountVectorizer(binary=True, minDF=4, inputCol="grams", outputCol="features").fit(training)
    regression = LogisticRegression(regParam=0.001, elasticNetParam=1.0, maxIter=60).fit(vocabulary.transform(training))
    telling = _telling_words(vocabulary.vocabulary, regression, families, Counter(w for text in prose for w in text.split()))
    model = LicenseModel(vocabulary, regression, families, telling, 0.0)
    judged = model.classify(examples.where("held_out"))
    right = judged.where(F.element_at(F.array(*map(F.lit, families)), F.col("label").cast("int") + 1) == F.col("family"))
    least = right.where(~F.col("family").isin(NONE, UNKNOWN)).agg(F.percentile("probability", F.lit(1 - KEPT_SHARE))).first()[0]
    examples.unpersist()
    return LicenseModel(vocabulary, regression, families, telling, least or 0.5)


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """One row per licence statement.

    Columns: doc_id, start and words (the statement's place: number of its first word in the text, from 0, and how
    many words the windows that hold it span), family, probability, similarity (words and pairs shared with the
    family's known wording, as a share of the shorter of the two), confirmed. Windows of one family that follow each other
    are one statement. Words are runs of letters and digits. Null texts have none; repeated rows give
    repeated results. Other columns are ignored.
    """
    # Numbered before the windows are taken apart, so that those of one text keep together.
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", _words(F.col("text")).alias("words"))
    windows = texts.select("row", "doc_id", F.explode(_windows("words")).alias("w"))
    if model.telling is not None:
        windows = windows.where(F.arrays_overlap("w.words", F.array(*map(F.lit, model.telling)).cast("array<string>")))
    grams = windows.select("row", "doc_id", "w.start", F.size("w.words").alias("length"), _grams(F.col("w.words")).alias("grams"))
    found = model.classify(grams).where(F.col("family") != NONE)
    similarity = F.lit(0.0)
    for family in TEMPLATES:
        similarity = F.when(F.col("family") == family, _similarity(family)).otherwise(similarity)
    likely = F.when(F.col("probability") >= model.least, F.col("family")).otherwise(UNKNOWN)
    found = found.withColumn("similarity", similarity).withColumn("family", likely).drop("grams")

    # A window that cuts off the name of a licence looks unknown; its neighbour holds the name.
    around = Window.partitionBy("row").orderBy("start").rangeBetween(-STEP_WORDS, STEP_WORDS)
    found = found.withColumn("named", F.max(F.col("family") != UNKNOWN).over(around))
    found = found.where((F.col("family") != UNKNOWN) | ~F.col("named"))
    order = Window.partitionBy("row", "family").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(order) > STEP_WORDS, F.lit(True))
    found = found.withColumn("apart", apart.cast("int")).withColumn("statement", F.sum("apart").over(order))
    whole = found.groupBy("row", "doc_id", "family", "statement").agg(
        F.min("start").alias("start"),
        (F.max(F.col("start") + F.col("length")) - F.min("start")).alias("words"),
        F.max("probability").alias("probability"),
        F.max("similarity").alias("similarity"),
    )
    confirmed = (F.col("family") != UNKNOWN) & (F.col("similarity") >= CONFIRMED_FROM)
    return whole.select("doc_id", "start", "words", "family", "probability", "similarity", confirmed.alias("confirmed"))
