"""Find licence notices with a trained paragraph classifier.

Logistic regression on hashed words and word pairs learns from well-known notices, from ordinary
sentences that use the same words, and from a bounded sample of the corpus. A paragraph is a line of a
text. Each of its words adds the weights of itself and of its pair with the word before, and the
stretch with the highest sum is the passage that speaks for a licence, wherever it stands in the line.
A second model tells the families apart. It names one only if it is surer than a cutoff calibrated on
parts that training did not see, and if no notice of another family has more in common with the
passage. Other licence wording is reported as ``unknown``, and passages that only share a few words
with a notice aren't reported.

Everything is built from DataFrame functions and Spark's own feature and model transformers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.tables import stored

#: Ordinary text, and licence wording of no known family.
NONE, UNKNOWN = "none", "unknown"

#: Common notices of each licence family, a sentence or less each.
NOTICES = {
    "agpl": ["GNU Affero General Public License", "licensed under the GNU Affero General Public License, version 3"],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License 2.0",
        "you may not use this file except in compliance with the License",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice",
        "governed by a BSD-style license",
        "the BSD License",
        "the 3-Clause BSD License",
    ],
    "cc-by": [
        "licensed under a Creative Commons Attribution 4.0 International License",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Licensed under CC BY 4.0",
        "Licensed under CC BY-SA 4.0",
    ],
    "cc-by-nc": [
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
    ],
    "cc0": ["CC0 1.0 Universal", "dedicated to the public domain under CC0", "has waived all copyright and related or neighboring rights to this work"],
    "epl": ["the Eclipse Public License", "made available under the terms of the Eclipse Public License 2.0"],
    "gpl": [
        "GNU General Public License",
        "licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "isc": ["the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl": ["GNU Lesser General Public License", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "mit": [
        "the MIT License",
        "licensed under MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ],
    "mpl": ["the Mozilla Public License", "subject to the terms of the Mozilla Public License, v. 2.0"],
    "reserved": ["All rights reserved"],
    "unlicense": ["free and unencumbered software released into the public domain", "the Unlicense"],
    UNKNOWN: [
        "Licensed under the terms of the license agreement",
        "This work is licensed under its own license, version 1",
        "Released under a custom license",
        "See the license file for the terms of use and redistribution",
        "Permission to use, copy and modify is granted under the following terms",
        "This software is distributed under the Example Public License",
        "Use of this program is subject to the vendor license",
    ],
}

#: Identifiers after ``SPDX-License-Identifier:``, by family.
IDENTIFIERS = {
    "agpl": ["AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"],
    "apache": ["Apache-2.0"],
    "bsd": ["BSD-2-Clause", "BSD-3-Clause"],
    "cc-by": ["CC-BY-4.0", "CC-BY-SA-4.0"],
    "cc-by-nc": ["CC-BY-NC-4.0", "CC-BY-NC-SA-4.0"],
    "cc0": ["CC0-1.0"],
    "epl": ["EPL-1.0", "EPL-2.0"],
    "gpl": ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"],
    "isc": ["ISC"],
    "lgpl": ["LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"],
    "mit": ["MIT"],
    "mpl": ["MPL-2.0"],
    "unlicense": ["Unlicense"],
}

#: Ordinary sentences with words that notices use as well.
ORDINARY = [
    "The committee will meet again on Monday to talk about the new school",
    "You can use this page to find all of the trains that stop here",
    "She was free to go and took a copy of the book with her",
    "Entry is free of charge for all children under twelve",
    "The tour is open free of charge to any person who asks at the desk",
    "Anyone may visit the museum free of charge on the first Sunday of the month",
    "Any person obtaining a ticket at the door must pay the full price",
    "Permission was granted to build a new road through the village",
    "Permission is granted to pupils who want to leave early",
    "He asked for permission to use the kitchen and was granted it",
    "The loan is granted provided that the following conditions are met by the buyer",
    "A room is yours for the night provided that the following conditions are met",
    "The following conditions are met in most large cities",
    "Guests may use the pool provided that they follow the rules",
    "The hall is used with or without heating in the winter",
    "They sell coffee with or without milk and sugar",
    "The general public was not admitted to the hearing",
    "The general public can visit the gardens from April on",
    "The general said that the public had a right to know",
    "Public transport is free for members of the foundation",
    "The new version of the play was better than the last one",
    "Version 2.0 of the map shows all the mountain paths",
    "Version 3 of the game adds new levels and a faster engine",
    "Install the software and restart the computer to use the new version",
    "This software helps you to keep track of all your files",
    "The software is sold in stores and comes with a printed manual",
    "She lost her driving license on the way to work",
    "You need a fishing license to use the lake in summer",
    "The city issued a license to open a bar in the old station",
    "His license was taken away for a year after the accident",
    "The company reserved a table for all of its guests",
    "All seats in the first two rows are reserved for the press",
    "All rights of way are marked on the map",
    "Human rights groups asked the court to hear the case",
    "Women won equal rights after a long struggle",
    "The Apache people lived in the mountains of the southwest",
    "The helicopter was an Apache of the latest model",
    "She studied physics at MIT before moving to Berlin",
    "MIT students built a solar car that crossed the country",
    "A mission to the eclipse left the public with questions",
    "The total eclipse drew the public to the beaches",
    "The movie was released under a different name in Europe",
    "The prisoners were released under strict terms",
    "The film was released to the public in the spring",
    "The house stands on land that is in the public domain of the town",
    "The creative team met to talk about the common goals of the work",
    "The House of Commons voted on the attribution of the funds",
    "A work of art can change how people see their city",
    "This work was carried out by students of the local school",
    "The terms of the agreement were published in the newspaper",
    "Under the terms of the treaty both countries keep their borders",
    "The report was published by the foundation last year",
    "Use of the car park is limited to two hours",
    "The redistribution of land changed the country for good",
    "The source of the river lies in a forest in the north",
    "Binary stars move around each other in regular orbits",
    "He wrote the code on a piece of paper and kept a copy of it",
    "The above notice was put up at the door of the town hall",
    "Read the notice at the entrance and keep a copy of your ticket",
    "No person may enter the site except in the company of a guide",
    "You may not use the lift in case of fire",
    "You may obtain a map of the park at the entrance",
    "The rules are subject to change and the prices as well",
    "Rights and duties of the members are listed in the statute",
    "The purpose of the visit was to look at the new school",
    "The fee for any purpose other than study is ten euros",
]

FEATURES = 1 << 15
#: What every word takes off a passage's sum, so that words which say nothing end it.
DRIFT = 0.5
#: About how many documents' lines stand for ordinary text in training, chosen by a hash of their ids.
SAMPLE_DOCUMENTS = 100
#: Words of the parts that ordinary text is cut into for training, as notices and passages are short as well.
ORDINARY_PARTS = (5, 9, 24)
#: Least share of a notice's word pairs that a passage must have to be named after its family.
AGREEMENT = 0.6
#: Least share of right guesses among unseen parts of notices that are as sure as the cutoff.
RIGHT = 0.9


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once for each row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Lower-cased words; marks inside a word, as in ``4.0`` or ``by-nc``, belong to it."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.\-]+|[.\-]+(?![\p{L}\p{N}])", " ")
    return F.filter(F.split(plain, " "), lambda word: word != "")


def pairs(found: Column) -> Column:
    """Distinct neighbouring words, joined; a single word is its own pair."""

    def joined(found: Column) -> Column:
        both = F.zip_with(found, F.slice(found, 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b))
        return F.array_distinct(F.when(F.size(found) > 1, F.filter(both, lambda pair: pair.contains(" "))).otherwise(found))

    return _with(found, joined)


def _buckets(found: Column, k: Column) -> tuple[Column, Column]:
    """The features of word ``k``: its own, and that of its pair with the word before."""
    own, last = F.get(found, k), F.coalesce(F.get(found, k - 1), F.lit(""))
    return F.pmod(F.hash(own), F.lit(FEATURES)), F.pmod(F.hash(last, own), F.lit(FEATURES))


def _numbers(found: Column) -> Column:
    """All features of some words, as strings."""
    both = _with(found, lambda found: F.transform(found, lambda _, k: F.array(*_buckets(found, k))))
    return F.flatten(both).cast("array<string>")


def notices(spark: SparkSession) -> DataFrame:
    """``family`` and ``words`` of each notice and identifier."""
    rows = [(family, text) for family, texts in NOTICES.items() for text in texts]
    rows += [(family, f"SPDX-License-Identifier: {name}") for family, names in IDENTIFIERS.items() for name in names]
    return spark.createDataFrame(rows, "family string, text string").select("family", words(F.col("text")).alias("words"))


def sample_lines(docs: DataFrame) -> DataFrame:
    """``words`` of the lines of about SAMPLE_DOCUMENTS documents, read where they are."""
    steps = 1 << 30
    share = min(steps, steps * SAMPLE_DOCUMENTS // max(docs.count(), 1) + 1)
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < share)
    lines = chosen.select(F.explode(F.split("text", "\n")).alias("line")).distinct()
    return lines.select(words(F.col("line")).alias("words")).where("size(words) > 0")


@dataclass
class LicenceModel:
    families: list[str]
    vectors: CountVectorizerModel  # of the features that notices have
    weights: list[float]  # of each feature, for a licence against ordinary text
    others: list[float]  # the same, but 0 for the features that notices have
    intercept: float
    family_model: LogisticRegressionModel
    cutoff: float


def _family_features(rows: DataFrame, vectors: CountVectorizerModel) -> DataFrame:
    """What the family model reads: each feature that notices have, and one sum of the weights of all others.

    Rows have ``numbers`` and ``others``. A column for every other feature would multiply with the
    number of families, and Spark's driver holds dozens of such tables while it trains.
    """
    other = F.aggregate("numbers", F.lit(0.0), lambda total, number: total + F.get("others", number.cast("int")))
    counted = vectors.transform(rows.withColumn("other", other).drop("others"))
    return VectorAssembler(inputCols=[vectors.getOutputCol(), "other"], outputCol="family_features").transform(counted)


def train(docs: DataFrame) -> LicenceModel:
    """Both classifiers, and the calibrated cutoff for naming a family."""
    spark, families = docs.sparkSession, [*NOTICES, NONE]
    known = notices(spark)
    size = F.size("words")
    sizes = F.array_distinct(F.array(F.least(size, F.lit(5)), F.least(size, F.lit(9)), size))
    cut = F.transform(F.sequence(F.lit(1), size - F.col("n") + 1), lambda k: F.slice("words", k, F.col("n")))
    parts = known.select("family", "words", F.explode(sizes).alias("n")).select("family", (F.col("n") == size).alias("whole"), F.explode(cut).alias("words"))
    ordinary = spark.createDataFrame([(text,) for text in ORDINARY], "text string").select(words(F.col("text")).alias("words"))
    licences = F.broadcast(known.agg(F.collect_set(pairs(F.col("words"))).alias("notices")))  # one row
    sample = sample_lines(docs).crossJoin(licences)
    is_notice = _with(pairs(F.col("words")), lambda own: F.exists("notices", lambda notice: _share(own, notice) >= AGREEMENT / 2))
    sample = ordinary.union(sample.where(~is_notice).select("words"))

    def in_parts(n: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size("words"), F.lit(n)), lambda k: F.slice("words", k, n))

    every = F.explode(F.concat(*map(in_parts, ORDINARY_PARTS)))
    plain = sample.select(F.lit(NONE).alias("family"), F.lit(False).alias("whole"), every.alias("words"))
    # Whole notices are always learnt from: a family may have no others.
    held = ~F.col("whole") & (F.pmod(F.xxhash64("words"), F.lit(5)) == 0)
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    examples = parts.union(plain).select(
        label.alias("family"), (F.col("family") != NONE).cast("double").alias("licence"), held.alias("unseen"), _numbers(F.col("words")).alias("numbers")
    )
    examples = stored(examples, "licence-examples")
    counts = CountVectorizer(inputCol="numbers", outputCol="features", vocabSize=FEATURES)
    vectors = counts.fit(examples)
    seen = vectors.transform(examples.where(~F.col("unseen"))).coalesce(4)
    licence = LogisticRegression(labelCol="licence", maxIter=30, regParam=2e-3).fit(seen)
    weights = [0.0] * FEATURES
    for number, weight in zip(vectors.vocabulary, licence.coefficients.toArray()):
        weights[int(number)] = round(float(weight), 4)
    vectors, others = counts.fit(examples.where("licence = 1")), list(weights)
    for number in vectors.vocabulary:
        others[int(number)] = 0.0
    row = F.broadcast(spark.createDataFrame([(others,)], "others array<double>"))
    examples = _family_features(examples.crossJoin(row), vectors).coalesce(4).cache()
    family = LogisticRegression(featuresCol="family_features", labelCol="family", maxIter=30, regParam=1e-3, family="multinomial").fit(examples.where(~F.col("unseen")))
    judged = family.transform(examples.where("unseen and licence = 1")).select((F.col("prediction") == F.col("family")).alias("right"), F.array_max(vector_to_array("probability")).alias("sure"))
    cutoffs = [k / 20 for k in range(8, 20)]
    row = judged.agg(*(F.avg(F.when(F.col("sure") >= t, F.col("right").cast("int"))).alias(str(k)) for k, t in enumerate(cutoffs))).first()
    examples.unpersist()
    cutoff = next((t for t, share in zip(cutoffs, row) if share is not None and share >= RIGHT), cutoffs[-1])
    return LicenceModel(families, vectors, weights, others, float(licence.intercept), family, cutoff)


def _share(found: Column, notice: Column) -> Column:
    """Share of a notice's word pairs that are among others."""
    return F.size(F.array_intersect(found, notice)) / F.size(notice)


def best_passage(found: Column, weights: Column) -> Column:
    """The neighbouring words with the highest sum of weights: that sum as ``evidence``, and ``words``, with one more on either side."""

    def weight(_: Column, k: Column, found: Column) -> Column:
        own, pair = _buckets(found, k)
        return F.get(weights, own) + F.get(weights, pair) - DRIFT

    def add(run: Column, weight: Column) -> Column:
        total, number = run["total"] + weight, run["number"] + 1
        better = total - run["low"] > run["best"]
        return F.struct(
            number.alias("number"),
            total.alias("total"),
            F.least(run["low"], total).alias("low"),
            F.when(total < run["low"], number).otherwise(run["low_at"]).alias("low_at"),
            F.greatest(run["best"], total - run["low"]).alias("best"),
            F.when(better, run["low_at"]).otherwise(run["first"]).alias("first"),
            F.when(better, number).otherwise(run["last"]).alias("last"),
        )

    names = {"number": 0, "total": 0.0, "low": 0.0, "low_at": 0, "best": 0.0, "first": 0, "last": 0}
    start = F.struct(*(F.lit(value).alias(name) for name, value in names.items()))

    def passage(found: Column) -> Column:
        run = F.aggregate(F.transform(found, lambda w, k: weight(w, k, found)), start, add)

        def described(run: Column) -> Column:
            begin, size = F.greatest(run["first"], F.lit(1)), run["last"] - run["first"]
            return F.struct((run["best"] + DRIFT * size).alias("evidence"), F.slice(found, begin, run["last"] - begin + 2).alias("words"))

        return _with(run, described)

    return _with(found, passage)


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` (from 1), ``family``, ``probability``, ``agreement`` and ``notice`` of each licence line.

    ``family`` is a key of NOTICES. A line with several notices is reported once, for the most
    evident passage. Null and empty texts have no notice; repeated rows are reported each by
    itself; other columns are ignored.
    """
    model = train(docs)
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "notice"))
    # As a row instead of a literal: Spark's driver writes out and keeps the text of every plan, with all that is in it.
    weights = F.broadcast(docs.sparkSession.createDataFrame([(model.weights, model.others)], "weights array<double>, others array<double>"))
    passage = best_passage(words(F.col("notice")), F.col("weights"))
    read = lines.crossJoin(weights).withColumn("passage", passage).where(F.col("passage.evidence") > -model.intercept)
    numbered = read.select("doc_id", "line", "notice", "passage.words", _numbers(F.col("passage.words")).alias("numbers"), "others")
    names = F.array(*map(F.lit, model.families))
    judged = model.family_model.setProbabilityCol("probabilities").transform(_family_features(numbered, model.vectors)).select(
        "doc_id", "line", "notice", "words", F.get(names, F.col("prediction").cast("int")).alias("guess"), F.array_max(vector_to_array("probabilities")).alias("probability")
    )
    known = notices(docs.sparkSession).select("family", pairs(F.col("words")).alias("pairs"))
    known = F.broadcast(known.agg(F.collect_list(F.struct("family", "pairs")).alias("notices")))  # one row

    def compared(own: Column) -> Column:
        return F.array_max(F.transform("notices", lambda n: F.struct(_share(own, n["pairs"]).alias("share"), F.size(n["pairs"]).alias("size"), n["family"].alias("family"))))

    nearest = judged.where(F.col("guess") != NONE).crossJoin(known).withColumn("nearest", _with(pairs(F.col("words")), compared))
    sure, alike = F.col("probability") >= model.cutoff, F.col("nearest.share") >= AGREEMENT
    family = F.when(sure & alike & (F.col("nearest.family") == F.col("guess")), F.col("guess")).when(
        alike | (sure & (F.col("guess") == UNKNOWN) & (F.col("nearest.share") > 0)), UNKNOWN
    )
    return nearest.select(
        "doc_id", (F.col("line") + 1).alias("line"), family.alias("family"), "probability", F.col("nearest.share").alias("agreement"), "notice"
    ).where("family is not null")
