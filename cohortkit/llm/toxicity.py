"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

The features are the density and weight of insulting words, plain and disguised by digits or
symbols, how many of them stand near a second-person pronoun, and the rates of capitals,
exclamation marks, punctuation and disguised words. The word list starts from common English
insults and is extended by word stems that are typical of toxic training texts in any
language. The word list, the trees and the isotonic calibration of their scores are each
fitted on their own part of a bounded sample of labelled texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.samples import labelled_texts
from cohortkit.session import Scratch

SAMPLE_PER_CLASS = 4000
STEM_LENGTHS = range(4, 9)
MAX_STEMS = 2000
MIN_STEM_RATIO = 8
INSULT_WEIGHT = 4.0
NEAR_WORDS = 6
TOXIC_FROM = 0.7

INSULTS = ("bastard bitch clown coward creep disgusting dumb fool freak garbage idiot imbecile "
           "jerk liar loser lunatic moron pathetic pig rat retard scum shit slut stupid trash "
           "ugly vermin whore worthless").split()
SECOND_PERSON = frozenset(w.encode() for w in (
    "you your yours yourself u ur tu te toi ton ta vous votre vos du dich dir dein deine ihr "
    "euch usted ustedes vosotros tus").split())

# Digits and symbols that stand in for letters.
_STAND_INS = str.maketrans("0134578@$!|", "oieastbasil", "*.-_")
_BLANKED = bytes(32 if b < 48 or 57 < b < 97 or 122 < b < 128 else b for b in range(256))


def words_of(lower: str) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters of a lower-cased text."""
    return lower.encode().translate(_BLANKED).split()


def stems_of(word: str) -> list[str]:
    return [word[:n] for n in STEM_LENGTHS if n <= len(word)]


class WordList:
    """Insulting words and word stems with their weights (log odds of toxic texts)."""

    def __init__(self, words: dict[bytes, float], stems: dict[bytes, float]):
        self.words, self.stems = words, stems
        self._heads = frozenset(w[:4] for w in [*words, *stems])

    def weight(self, word: bytes) -> float:
        """The largest weight of the word and its stems; 0 for other words."""
        if word[:4] not in self._heads:
            return 0.0
        stems = [self.stems.get(stem.encode(), 0.0) for stem in stems_of(word.decode())]
        return max([self.words.get(word, 0.0), *stems])


FEATURES = ("insults", "disguised_insults", "near_second_person", "insult_count", "weight",
            "strongest", "capitals", "marks", "punctuation", "disguised_words", "length")


def features(text: str, known: WordList) -> list[float]:
    """Values of FEATURES."""
    lower = text.lower()
    words = words_of(lower)
    n, size = max(len(words), 1), max(len(text), 1)
    weights = list(map(known.weight, words))
    hits = [i for i, weight in enumerate(weights) if weight]
    near = sum(1 for i in hits
               if not SECOND_PERSON.isdisjoint(words[max(i - NEAR_WORDS, 0):i + NEAR_WORDS + 1]))
    disguised = insults = 0
    for token in lower.split():
        if not token.isalpha():
            token = token.strip(".,;:!?\"'()")
            if token and not token.isalpha() and not token.isdigit() and token.isascii():
                disguised += any(c.isalpha() for c in token)
                insults += known.weight(token.translate(_STAND_INS).encode()) > 0
    return [100 * len(hits) / n, 100 * insults / n, near / max(len(hits), 1),
            float(min(len(hits), 20)), sum(weights), max(weights, default=0.0),
            sum(text.count(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ") / size,
            100 * (text.count("!") + text.count("?")) / size,
            sum(text.count(c) for c in ".,;:-\"'()") / size, 100 * disguised / n, math.log(n)]


def feature_column(known: WordList):
    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def extract(texts: pa.Array) -> pa.Array:
        return pa.array([features(text.as_py() or "", known) for text in texts],
                        pa.list_(pa.float64()))
    return extract


@F.arrow_udf(T.ArrayType(T.StringType()))
def _distinct_stems(texts: pa.Array) -> pa.Array:
    return pa.array([sorted({stem for word in set(words_of((text.as_py() or "").lower()))
                             for stem in stems_of(word.decode())}) for text in texts],
                    pa.list_(pa.string()))


def learn_words(sample: DataFrame) -> WordList:
    """INSULTS and at most MAX_STEMS stems that are far more frequent in texts with ``label``
    1 than in the others."""
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    in_toxic = F.count(F.when(F.col("label") == 1, 1))
    ratio = (F.col("t") / (toxic + 1)) / ((F.col("n") - F.col("t") + 0.5) / (clean + 1))
    stems = (sample.select("label", F.explode(_distinct_stems("text")).alias("stem"))
             .groupBy("stem").agg(in_toxic.alias("t"), F.count("*").alias("n"))
             .filter((F.col("t") >= max(4, 0.01 * toxic)) & (ratio >= MIN_STEM_RATIO))
             .select("stem", "t", F.log(ratio).alias("weight"))
             .orderBy(F.desc(F.col("t") * F.col("weight")), "stem").limit(MAX_STEMS))
    return WordList({w.encode(): INSULT_WEIGHT for w in INSULTS},
                    {r["stem"].encode(): r["weight"] for r in stems.collect()})


class ToxicityModel:
    """Word list, trees and calibration; ``trees`` is None where the labels had one value."""

    def __init__(self, words: WordList, trees=None, calibration=None):
        self.words, self.trees, self.calibration = words, trees, calibration

    def score(self, docs: DataFrame, id_column: str = "doc_id",
              text_column: str = "text") -> DataFrame:
        """``(id, score)`` for every row, between 0 and 1. Null texts count as empty ones,
        which are scored too."""
        rows = docs.select(id_column, feature_column(self.words)(text_column).alias("x"))
        if self.trees is None:
            return rows.select(id_column, F.lit(0.0).alias("score"))
        raw = _raw_score(self.trees, rows)
        return self.calibration.transform(raw).select(
            id_column, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))


def _raw_score(trees, rows: DataFrame) -> DataFrame:
    scored = trees.transform(rows.withColumn("features", array_to_vector("x")))
    return scored.withColumn("raw", vector_to_array("probability")[1]) \
        .drop("features", "rawPrediction", "probability", "prediction")


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                 per_class: int = SAMPLE_PER_CLASS, id_column: str = "doc_id",
                 text_column: str = "text") -> ToxicityModel:
    """Fit on distinct texts of at most about ``per_class`` documents of each label."""
    scratch = Scratch(docs.sparkSession, "toxicity")
    sample = labelled_texts(docs, labels, label, per_class, id_column, text_column)
    sample = scratch.store(
        sample.select(F.col(text_column).alias("text"), F.col("label").cast("int").alias("label"))
        .filter("text IS NOT NULL AND label IN (0, 1)").distinct()
        .withColumn("part", F.pmod(F.xxhash64("text"), F.lit(5))), "sample")
    words = learn_words(sample.filter("part < 2"))
    rows = scratch.store(sample.filter("part > 1").select(
        (F.col("part") == 4).alias("later"), F.col("label").cast("double").alias("label"),
        feature_column(words)("text").alias("x")), "features").coalesce(4).cache()
    split = rows.select("later", "label").distinct().count()
    model = ToxicityModel(words)
    if split == 4:
        trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(
            rows.filter("NOT later").withColumn("features", array_to_vector("x")))
        calibration = IsotonicRegression(featuresCol="raw").fit(
            _raw_score(trees, rows.filter("later")))
        model = ToxicityModel(words, trees, calibration)
    rows.unpersist()
    scratch.remove()
    return model
