"""Session helpers: building a session and finding shared scratch space.

Jobs that cut lineage or stage intermediate tables write under the session's checkpoint
folder. On a cluster that folder must be on storage that every machine reads, so a missing
setting is an error there; only single-machine sessions get a temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "cohortkit",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Return a session with adaptive execution on, the web UI off and streaming state
    in RocksDB.

    ``checkpoint_dir`` is used only when the cluster configuration names none.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.parquet.compression.codec", "zstd")
               # Streaming state (payroll spans, person-months) kept in RocksDB, off the heap.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the base folder for checkpoints and staging.

    ``spark.checkpoint.dir`` wins, then a folder set with ``setCheckpointDir``, then
    ``fallback``. Without any, a single-machine session gets a new temporary folder and
    a cluster session raises ``ValueError``.
    """
    sc = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir() or fallback
    if not base:
        if not _single_machine(sc.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="cohortkit-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base


def _single_machine(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint folder for one run's staging."""
    return os.path.join(ensure_checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")


class Scratch:
    """Intermediate tables of one run, stored as Parquet in the shared scratch space.

    Unlike a checkpointed frame, a stored table has its true size, so later joins are
    planned well, and readers load only the columns they use. Tables that later results
    no longer read can be removed; the class removes only what it stored itself.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.base = scratch_path(spark, label)
        self._stored: set[str] = set()

    def path(self, name: str) -> str:
        """Where the run keeps table ``name``, for callers that write it themselves."""
        self._stored.add(name)
        return os.path.join(self.base, name)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = self.path(name)
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def remove(self, *names: str) -> None:
        """Remove the named tables, or all tables when none is named."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for name in names or tuple(self._stored):
            if name in self._stored:
                path = jvm.org.apache.hadoop.fs.Path(os.path.join(self.base, name))
                path.getFileSystem(conf).delete(path, True)
                self._stored.discard(name)
