"""Corpus preparation applied to the tables under one folder.

Each function takes ``(spark, root)`` and reads whole tables: ``documents`` and, where
needed, ``labels`` or ``benchmark``. Models are fitted on some folds of the documents, told
apart by a checksum of the id; the others are marked ``held_out``, so a result also measures
its model.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import (decontaminate, language, licences, near_duplicates, packing,
                           personal_data, quality, ranked_search, repeated_lines, sharding, toxicity,
                           word_trie)
from cohortkit.llm.batches import limit_batches
from cohortkit.llm.samples import id_remainder
from cohortkit.sources.tables import table_path

VOCABULARY = "byte_bpe_50k.json"
SHARDS = 40


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table under ``root``; Python functions of the session get its texts in small batches."""
    limit_batches(spark)
    return spark.read.parquet(table_path(root, table))


def vocabulary_path() -> str:
    """The vocabulary file in the folder named by TOKENIZER_DIR, on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    held_out = id_remainder("doc_id", 3) == 1
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out))
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score",
        F.when(F.col("score") >= toxicity.TOXIC_FROM, 1).otherwise(0).alias("predicted"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Lines that state a licence, with its family."""
    return licences.scan_licences(read(spark, root, "documents"), licences.LicenceModel.fit(spark))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents' texts without passages that an earlier document also holds."""
    cleaned = repeated_lines.remove_repeated(read(spark, root, "documents"))
    return cleaned.select("doc.doc_id", F.col("removed").alias("removed_chunks"), "left", "text")


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document."""
    docs = read(spark, root, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    network = language.fit_network(docs.filter(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"),
                            language.language_of(network)("text").alias("p"))
    return predicted.select("doc_id", "held_out", "p.lang_pred", "p.score")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items each document holds passages of, and how many of its words."""
    found = decontaminate.find_items(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document and whether it is good enough to keep."""
    docs = read(spark, root, "documents")
    return quality.assess(docs, quality.fit_field(docs, read(spark, root, "labels")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to."""
    return near_duplicates.near_duplicate_groups(read(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data, plainly or in disguise."""
    docs = read(spark, root, "documents")
    found = docs.select("doc_id", personal_data.personal_data("text").alias("spans"))
    plain = F.filter("spans", lambda s: s["plain"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, name))).cast("long").alias(f"n_{name}")
              for name in personal_data.KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(personal_data.joined_spans(plain), 256).alias("base_sha256"),
                        personal_data.joined_spans(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's tokens in training sequences of fixed length."""
    return packing.pack_documents(read(spark, root, "documents"), vocabulary_path())


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents dealt into shards of near-equal size, equal texts together."""
    placed = sharding.assign_shards(read(spark, root, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def encoded_texts(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of each document, and the text they decode to, as checksums."""
    docs, path = read(spark, root, "documents"), vocabulary_path()
    ids = docs.select("doc_id", word_trie.encode_texts(path)("text").alias("ids"))
    return ids.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(word_trie.decode_ids(path)("ids"), 256).alias("decoded_sha256"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest to each benchmark item by shared terms."""
    return ranked_search.search(read(spark, root, "documents"), read(spark, root, "benchmark"))
