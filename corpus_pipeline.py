"""A training corpus from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)`` and returns a frame; all but the last keep the
columns of ``documents``. Stages hand over through Parquet tables, so a lost executor repeats
one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.llm import decontaminate, near_duplicates, packing, quality, repeated_lines
from cohortkit.llm.batches import limit_batches
from cohortkit.llm.queries import read, vocabulary_path
from cohortkit.session import Scratch

#: Documents packed together; their token ids are in one task's memory at once.
GROUP_ROWS_WITH_IDS = 4_000


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are very short, repetitive or mostly boilerplate."""
    return quality.keep_good(docs, quality.fit_field(docs, read(spark, sf_dir, "labels")))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document also holds."""
    limit_batches(spark)
    return repeated_lines.without_repeated(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of nearly equal ones."""
    limit_batches(spark)
    return near_duplicates.one_of_each_group(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of benchmark items."""
    return decontaminate.remove_items(docs, read(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and place them in training sequences."""
    limit_batches(spark)
    return packing.pack_documents(docs, vocabulary_path(), with_ids=True,
                                  group_rows=GROUP_ROWS_WITH_IDS)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", remove_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_items),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus of the documents under ``sf_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, sf_dir), f"stage-{i}")
        if i:
            scratch.remove(f"stage-{i - 1}")
    return docs
