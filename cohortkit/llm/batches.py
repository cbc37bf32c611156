"""Batch size for Python functions over texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
MAX_ROWS = 500


def limit_batches(spark: SparkSession) -> None:
    """Let Spark hand at most MAX_ROWS rows at a time to Python functions of this session.
    Texts are far longer than the values its default is meant for, and Python workers keep
    the memory of their largest batch. A smaller setting stays."""
    rows = int(spark.conf.get(BATCH_ROWS, "0"))
    if not 0 < rows <= MAX_ROWS:
        spark.conf.set(BATCH_ROWS, MAX_ROWS)
