"""Writers for job outputs.

All writes are whole-table replacements or typed appends to folders the caller names,
so a rerun after a stop overwrites any partial output. Compression is zstd Parquet.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.session import ensure_checkpoint_dir


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast columns by position to ``schema`` (names and types), as a typed insert does."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    return df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name)
                       for c, f in zip(df.columns, schema.fields)])


def replace_table(df: DataFrame, path: str, partition_by: Iterable[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing whatever was there."""
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def reads_from(df: DataFrame, folder: str) -> bool:
    """Whether any file that ``df`` reads lies in ``folder``.

    Both sides are compared as full paths with their file system, so a folder named without
    a scheme matches files listed with one.
    """
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()

    def qualified(path) -> str:
        return path.getFileSystem(conf).makeQualified(path).toString()
    target = qualified(jvm.org.apache.hadoop.fs.Path(folder))
    parents = {f.rsplit("/", 1)[0] for f in df.inputFiles()}
    return any((qualified(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(p))) + "/")
               .startswith(target + "/") for p in parents)


def append_typed(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Append rows to a typed table at ``path``, casting by position to its schema."""
    conform(df, schema).write.mode("append").option("compression", "zstd").parquet(path)


def write_clustered(df: DataFrame, path: str, key: str, buckets: int,
                    table_name: str | None = None) -> None:
    """Store ``df`` bucketed and sorted by ``key`` at ``path``.

    Rows are dealt by ``key`` first, so each bucket is one file. Later joins and
    aggregations on ``key`` against the registered table skip their shuffle. The table is registered in the session catalog as ``table_name``.
    """
    name = table_name or "clustered_" + re.sub(r"\W", "_", path.rstrip("/").split("/")[-1])
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    (df.repartition(buckets, key).write.mode("overwrite").format("parquet").option("compression", "zstd")
       .option("path", path).bucketBy(buckets, key).sortBy(key).saveAsTable(name))


def write_split(df: DataFrame, path: str, column: str) -> None:
    """Store ``df`` split into one folder per value of ``column``; readers of one value
    touch only its folder.

    Rows are dealt by ``column`` first. Adaptive execution cuts values with many rows into
    parts of even size, so the number of files follows the data and not the number of tasks.
    """
    replace_table(df.hint("rebalance", column), path, partition_by=[column])


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` under ``name`` for later jobs, replacing an earlier view."""
    df.createOrReplaceTempView(name)
    return df


def publish_split_views(spark: SparkSession, path: str, column: str,
                        values: Iterable[str], prefix: str) -> dict[str, str]:
    """One view per value over a table written by :func:`write_split`.

    Each view filters on the partition column, so it reads only its own folder.
    Returns the mapping from value to view name.
    """
    table = spark.read.parquet(path)
    names = {}
    for value in values:
        name = f"{prefix}{value}"
        table.filter(F.col(column) == F.lit(value)).createOrReplaceTempView(name)
        names[value] = name
    return names


def drop_views(spark: SparkSession, names: Iterable[str]) -> None:
    for name in names:
        spark.catalog.dropTempView(name)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A lost executor then recomputes from the checkpoint files, not from the start.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
