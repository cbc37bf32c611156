"""Payroll results kept current as returns arrive, with Structured Streaming.

Returns are read as a stream in arrival order. Nothing is dropped for lateness (no
watermark): a return arriving years after its period still updates its person or
month. Streaming aggregations hold the running state in the state store under the
query's checkpoint, so a restarted job resumes from the last committed batch and no
return is counted twice or skipped.

Each micro-batch adds the rows it changed to a changelog, in a folder named by the batch id;
the current table is the newest row per key. Replaying a batch after a failure adds
identical rows under the same id, so readers see the same result. Every MERGE_EVERY batches
the current table is stored whole. Readers start from the last one stored and need only the
changes since, so a batch costs the same however many came before it. Older folders are no
longer read and are left for the folder's owner to remove. The changelogs under the output
folder ``out``, each with its ``changes`` and ``merged`` tables:

* ``spans``      - changelog of (person_id, first_payment, last_payment, n_returns)
* ``person_month`` - changelog of qualifying pay per (period_date, person_id),
  partitioned by month
* ``monthly``    - changelog of (period_date, n_people, total_amt), rewritten for the
  months a batch touched
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from contextlib import contextmanager
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit import presets as P
from cohortkit.operators.payments import qualifying_payroll

EPOCH = "batch_id"
#: Batches between two whole copies of a changelog's current table.
MERGE_EVERY = 16


def _write(df: DataFrame, path: str, mode: str, partition_by: Sequence[str]) -> None:
    if partition_by:
        # One file per partition value and batch, not one per task and value.
        df.repartition(*partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def _finished(spark: SparkSession, path: str, table: str) -> dict[int, str]:
    """The completely written folders of a changelog's table by their batch id."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    marks = jvm.org.apache.hadoop.fs.Path(os.path.join(path, table, f"{EPOCH}=*", "_SUCCESS"))
    folders = [str(f.getPath().getParent()) for f in marks.getFileSystem(conf).globStatus(marks) or ()]
    return {int(f.rsplit("=", 1)[1]): f for f in folders}


def _append_changes(df: DataFrame, path: str, epoch: int, keys: Sequence[str],
                    partition_by: Sequence[str] = (), merge_every: int = MERGE_EVERY) -> None:
    """Add a batch's rows to the changelog at ``path`` and store its current table when due."""
    _write(df, os.path.join(path, "changes", f"{EPOCH}={epoch}"), "append", partition_by)
    if (epoch + 1) % merge_every == 0:
        # A copy that a stopped run left unfinished is not read; the next one replaces it.
        _write(current(df.sparkSession, path, keys), os.path.join(path, "merged", f"{EPOCH}={epoch}"),
               "ignore", partition_by)


def current(spark: SparkSession, path: str, keys: Sequence[str],
            only: DataFrame | None = None) -> DataFrame:
    """The newest row per key of a changelog.

    ``only`` restricts the keys read (a semi-join before the aggregation, which lets
    a changelog partitioned on that key skip the other partitions).
    """
    merged = _finished(spark, path, "merged")
    last = max(merged, default=-1)
    parts = [(os.path.join(path, "merged"), [merged[last]])] if merged else []
    newer = [f for epoch, f in _finished(spark, path, "changes").items() if epoch > last]
    if newer or not merged:
        parts.append((os.path.join(path, "changes"), newer))
    log = reduce(DataFrame.unionByName, [spark.read.option("basePath", base).parquet(*folders)
                                         for base, folders in parts])
    if "period_date" in log.columns:
        log = log.withColumn("period_date", F.col("period_date").cast("date"))
    if only is not None:
        log = log.join(only, list(only.columns), "left_semi")
    values = [c for c in log.columns if c not in keys and c != EPOCH]
    newest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(EPOCH)).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def _partitions(spark: SparkSession, n: int | None):
    """Use ``n`` shuffle partitions while a streaming query starts.

    A stateful query fixes its number of state partitions when it first starts (the
    query clones the session then, and restarts take the number from the
    checkpoint), so this sets the state layout without changing the session.
    """
    if n is None:
        yield
        return
    old = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(n))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, old)


def _start(writer_of: Callable[[], object], spark: SparkSession,
           state_partitions: int | None) -> StreamingQuery:
    with _partitions(spark, state_partitions):
        return writer_of().start()


def start_employment_spans(returns: DataFrame, out: str, checkpoint: str,
                           employer: int = P.DEFENCE_EMPLOYER,
                           min_amount: Decimal = P.MIN_PAYMENT,
                           available_now: bool = True,
                           state_partitions: int | None = None,
                           merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep first and last paid month and the number of qualifying returns per person.

    ``state_partitions`` sets how many partitions hold the per-person state (default:
    the session's shuffle partitions when the query first starts). Every ``merge_every``
    batches the current table is stored whole.
    """
    spans = (qualifying_payroll(returns, employer, min_amount)
             .groupBy("person_id")
             .agg(F.min("period_date").alias("first_payment"),
                  F.max("period_date").alias("last_payment"),
                  F.count("*").alias("n_returns")))
    path = os.path.join(out, "spans")

    def publish(batch: DataFrame, epoch: int) -> None:
        _append_changes(batch, path, epoch, ["person_id"], merge_every=merge_every)

    def writer():
        w = (spans.writeStream.outputMode("update").foreachBatch(publish)
             .option("checkpointLocation", checkpoint))
        return w.trigger(availableNow=True) if available_now else w
    return _start(writer, returns.sparkSession, state_partitions)


def current_spans(spark: SparkSession, out: str) -> DataFrame:
    return current(spark, os.path.join(out, "spans"), ["person_id"]).select(
        "person_id", "first_payment", "last_payment", "n_returns")


def start_monthly_headcount(returns: DataFrame, out: str, checkpoint: str,
                            employer: int = P.DEFENCE_EMPLOYER,
                            min_amount: Decimal = P.MIN_PAYMENT,
                            available_now: bool = True,
                            state_partitions: int | None = None,
                            merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep, per payroll month, the distinct people paid and their total pay.

    The state holds qualifying pay per (month, person). After each batch the months it
    touched are recounted from the person-month changelog - only those months, found
    by a semi-join on the batch's months - and their new rows are appended to the
    monthly changelog. A late return therefore changes the row of its own month.
    """
    person_month = (qualifying_payroll(returns, employer, min_amount)
                    .groupBy("period_date", "person_id")
                    .agg(F.sum("gross_amt").alias("amount")))
    pm_path = os.path.join(out, "person_month")
    monthly_path = os.path.join(out, "monthly")

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.persist()  # used twice; without it the stateful aggregation would run again
        latest = batch
        if not batch.isEmpty():
            keys = ["period_date", "person_id"]
            _append_changes(batch, pm_path, epoch, keys, ["period_date"], merge_every)
            latest = current(batch.sparkSession, pm_path, keys,
                             only=batch.select("period_date").distinct())
        months = (latest.groupBy("period_date")
                  .agg(F.count("*").alias("n_people"),
                       F.sum("amount").cast("decimal(28,2)").alias("total_amt")))
        _append_changes(months, monthly_path, epoch, ["period_date"], merge_every=merge_every)
        batch.unpersist()

    def writer():
        w = (person_month.writeStream.outputMode("update").foreachBatch(publish)
             .option("checkpointLocation", checkpoint))
        return w.trigger(availableNow=True) if available_now else w
    return _start(writer, returns.sparkSession, state_partitions)


def current_headcount(spark: SparkSession, out: str) -> DataFrame:
    return current(spark, os.path.join(out, "monthly"), ["period_date"]).select(
        "period_date", "n_people", "total_amt")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
