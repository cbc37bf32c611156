"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000
MAX_CLASSES = 200


def id_remainder(id_column: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id's text modulo ``folds``; null without id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def per_class_sample(rows: DataFrame, column: str, per_class: int,
                     id_column: str = "doc_id") -> DataFrame:
    """About ``per_class`` rows of each non-null value of ``column`` (all, where there are
    fewer), chosen by a hash of the id; of more than MAX_CLASSES values the most frequent."""
    known = rows.filter(F.col(column).isNotNull() & F.col(id_column).isNotNull())
    counts = known.groupBy(column).count().orderBy(F.desc("count"), column).limit(MAX_CLASSES)
    limits = {r[column]: min(_STEPS, -(-_STEPS * per_class // r["count"])) for r in counts.collect()}
    if not limits:
        return known
    bound = F.coalesce(*[F.when(F.col(column) == v, F.lit(n)) for v, n in limits.items()], F.lit(0))
    return known.filter(F.pmod(F.xxhash64(id_column), F.lit(_STEPS)) < bound)


def labelled_texts(docs: DataFrame, labels: DataFrame, column: str, per_class: int,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, text, label)`` of a bounded sample of labelled documents. The sampled labels
    are few by construction, so they are broadcast to the scan of the documents."""
    sample = per_class_sample(labels, column, per_class, id_column)
    chosen = F.broadcast(sample.select(F.col(id_column), F.col(column).alias("label")))
    return docs.select(id_column, text_column).join(chosen, id_column)
