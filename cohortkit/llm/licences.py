"""Licence notices in texts, by family.

Paragraphs that hold a word or name that licence notices use are classified by a logistic
regression over hashed runs of one to three words. It is trained on variations of known
notices and, as its "unknown" class, on sentences that use the same words otherwise. A family
is accepted from a probability at which held-out unknown sentences almost never reach it, and
only if the paragraph shares enough word pairs with a notice of that family; everything else
is reported as "unknown".

Blank lines end a paragraph. So does a line break where the text isn't wrapped: after a
short or very long line, or between two sentences.

The scan is a filter and a projection of the documents: no shuffle and no Python.
"""

from __future__ import annotations

import random

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
BUCKETS = 1 << 14
MIN_SHARED_PAIRS = 0.6
UNKNOWN_ACCEPTED = 0.01
VARIATIONS = 24

# Usual wording of licence notices.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0", "Licensed under Apache 2.0",
               "you may not use this file except in compliance with the License"],
    "mit": ["Released under the MIT License", "Licensed under the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"],
    "bsd": ["Licensed under the BSD 3-Clause License", "Use of this source code is governed by a "
            "BSD-style license", "Redistribution and use in source and binary forms, with or "
            "without modification, are permitted"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation",
            "Licensed under the GNU GPL v3", "Released under the GPL"],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 2.1",
             "you can redistribute it and/or modify it under the terms of the GNU Lesser General "
             "Public License as published by the Free Software Foundation",
             "Licensed under the GNU LGPL v3", "Released under the LGPL"],
    "agpl": ["Licensed under the GNU Affero General Public License, version 3",
             "you can redistribute it and/or modify it under the terms of the GNU Affero General "
             "Public License as published by the Free Software Foundation",
             "Licensed under the GNU AGPL v3", "Released under the AGPL"],
    "mpl": ["Licensed under the MPL 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "cc-by": ["Licensed under CC BY 4.0",
              "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons "
                 "Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons "
                 "Attribution-NonCommercial 4.0 International License"],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0", "This work is licensed under a Creative Commons "
                 "Attribution-NoDerivatives 4.0 International License"],
    "public-domain": ["This work is dedicated to the public domain under CC0 1.0 Universal",
                      "This is free and unencumbered software released into the public domain"],
    "all-rights-reserved": ["All rights reserved", "Copyright 2020 the authors. All rights reserved",
                            "No part of this publication may be reproduced without permission"],
}
OTHER_USES = [
    "The driver had lost her license and had to take the test again",
    "He was licensed to practise medicine in three countries",
    "The public library is free and open to any person",
    "All seats in the front rows are reserved for guests",
    "The warranty of the washing machine covers two years of use",
    "She asked for permission to leave the room",
    "The commons voted on the terms of the new fishing licence",
    "Civil rights were reserved to a few under the old law",
    "The institute at MIT released a new version of the study",
    "The general public may use the park without charge",
    "The apache helicopter landed near the source of the river",
    "A license fee is due for every television",
]
# Words and names of which every licence notice has at least one. Names are told by their
# capitals: "mit" is a German word.
ANCHORS = (r"(?i:\b(?:re|sub|un)?licen[cs]\w*|\b(?:permission|permitted|redistribut\w+|copyleft)\b"
           r"|\bpublic\s+domain\b|\brights\s+reserved\b|\bcreative\s+commons\b|\bunder\s+(?:the\s+)?MIT\b)"
           r"|\b(?:[AL]?GPL|GNU\b|CC[ -](?:BY|0)|CC0|Apache\b|APACHE\b|MPL|Mozilla Public|BSD)")
# Lengths of lines that may go on in the next one.
WRAPPED_FROM, WRAPPED_TO = 40, 160
# A notice often ends in the licence's name or version, without a full stop.
_SENTENCE_END = r"""(?:[.!?]["')\]]*|\b[Ll]icen[cs]e|[0-9]|reserved)\s*$"""
_SENTENCE_START = r"^[^\p{L}\p{N}]*(?!International|Universal|Unported)\p{Lu}"
_FILLED = r"[\p{L}\p{N}]"


def paragraphs(text: Column) -> Column:
    """The paragraphs of a text, each line of them led by a newline, its number and a colon."""
    lines = F.split(text, "\n")

    def numbered(line: Column, i: Column) -> Column:
        before = F.get(lines, i - 1)
        wrapped = (F.length(before).between(WRAPPED_FROM, WRAPPED_TO) & before.rlike(_FILLED)
                   & line.rlike(_FILLED)
                   & ~(before.rlike(_SENTENCE_END) & line.rlike(_SENTENCE_START)))
        return F.concat(F.when(wrapped, "\n").otherwise("\n\n"), i.cast("string"), F.lit(":"), line)

    marked = F.array_join(F.transform(lines, numbered), "")
    return F.transform(F.split(F.substr(marked, F.lit(3)), "\n\n"), lambda p: F.concat(F.lit("\n"), p))


def word_runs(text: Column, longest: int = 3) -> Column:
    """Distinct runs of one to ``longest`` words of a text, lower-cased."""
    words = F.filter(F.split(F.lower(text), r"[^a-z0-9.]+|\.(?=\s|$)"), lambda w: w != "")

    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " "))

    return F.array_distinct(F.concat(*map(of_length, range(1, longest + 1))))


def _pairs(text: Column) -> Column:
    return F.filter(word_runs(text, 2), lambda run: run.contains(" "))


def training_rows(seed: int = 0) -> list[tuple[str, str, bool]]:
    """``(family, text, held out)``: notices with words around them or a word left out, and
    unknown sentences, some of them made of a notice's words in random order."""
    rng = random.Random(seed)
    filler = " ".join(OTHER_USES).lower().split()
    rows = []
    for family, notices in NOTICES.items():
        for notice in notices:
            for i in range(VARIATIONS):
                words = notice.split()
                if i % 3 == 1 and len(words) > 5:
                    del words[rng.randrange(len(words))]
                around = [rng.choices(filler, k=rng.randrange(0, 6) * (i > 2)) for _ in range(2)]
                rows.append((family, " ".join([*around[0], *words, *around[1]]), i % 4 == 3))
                if i % 2:
                    rng.shuffle(words)
                    rows.append((UNKNOWN, " ".join(rng.sample(words, len(words) // 2 + 1)),
                                 i % 4 == 3))
    for i in range(VARIATIONS):
        for sentence in OTHER_USES:
            start = rng.randrange(0, 4) * (i > 0)
            rows.append((UNKNOWN, " ".join(sentence.split()[start:]), i % 4 == 3))
    return rows


class LicenceModel:
    def __init__(self, families: list[str], regression, threshold: float):
        self.families, self.regression, self.threshold = families, regression, threshold

    @staticmethod
    def _hashed(rows: DataFrame) -> DataFrame:
        return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="runs",
                         outputCol="features").transform(rows.withColumn("runs", word_runs(F.col("line"))))

    def classify(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with a string column ``line``) with the likeliest ``family`` and its
        ``probability``."""
        scored = self.regression.transform(self._hashed(rows)) \
            .withColumn("each", vector_to_array("probability"))
        best = F.array_max("each")
        families = F.array(*map(F.lit, self.families))
        return scored.select(*rows.columns, best.alias("probability"), F.element_at(
            families, F.array_position("each", best).cast("int")).alias("family"))

    @classmethod
    def fit(cls, spark: SparkSession) -> LicenceModel:
        families = [UNKNOWN, *NOTICES]
        rows = spark.createDataFrame(
            [(float(families.index(f)), text, held) for f, text, held in training_rows()],
            "label double, line string, held boolean").coalesce(1).cache()
        regression = LogisticRegression(regParam=0.001, maxIter=60).fit(
            cls._hashed(rows.filter("NOT held")))
        model = cls(families, regression, 0.0)
        reached = model.classify(rows.filter("held AND label = 0"))
        reached = reached.select(F.when(F.col("family") == UNKNOWN, 0.0)
                                 .otherwise(F.col("probability")).alias("p"))
        model.threshold = max(0.5, reached.agg(
            F.percentile("p", F.lit(1 - UNKNOWN_ACCEPTED))).first()[0])
        rows.unpersist()
        return model


def scan_licences(docs: DataFrame, model: LicenceModel, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per paragraph with a licence word: the id, ``line_no`` (from 0) of the first line
    with such a word, ``licence`` (a family or "unknown"), ``probability`` of the likeliest
    family, and the paragraph as one ``line``.

    Null and empty texts give no rows; repeated rows give repeated results.
    """
    numbered = docs.filter(F.col(text_column).rlike(ANCHORS)).select(
        F.col(id_column).alias("id"), F.explode(paragraphs(F.col(text_column))).alias("lines"))
    # A paragraph whose only licence word is itself wrapped counts from its first line.
    first = F.coalesce(*[F.nullif(F.regexp_extract("lines", rf"\n([0-9]+):{rest}", 1), F.lit(""))
                         for rest in (rf"[^\n]*?(?:{ANCHORS})", "")])
    joined = F.regexp_replace(F.regexp_replace("lines", r"^\n[0-9]+:", ""), r"\s*\n[0-9]+:", " ")
    found = model.classify(numbered.select("id", first.cast("int").alias("line_no"), joined.alias("line"))
                           .filter(F.col("line").rlike(ANCHORS)))
    own = _pairs(F.col("line"))
    shared = F.coalesce(*[
        F.when(F.col("family") == family, F.greatest(F.lit(0.0), *[
            F.size(F.array_intersect(own, pairs)) / F.size(pairs)
            for pairs in (_pairs(F.lit(notice)) for notice in notices)]))
        for family, notices in NOTICES.items()], F.lit(0.0))
    sure = (F.col("probability") >= model.threshold) & (shared >= MIN_SHARED_PAIRS)
    return found.select(F.col("id").alias(id_column), "line_no",
                        F.when(sure, F.col("family")).otherwise(UNKNOWN).alias("licence"),
                        "probability", "line")
