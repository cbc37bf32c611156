"""Shards of near-equal size that keep equal texts together.

Texts are hashed into a fixed number of ordered cells, so equal texts share a cell. The
cells' sizes are summed over all rows, and the smallest capacity for which the ordered cells
fit into the wanted number of contiguous shards is found by binary search; a greedy pass
checks each capacity and gives the cuts. Only one sum per cell reaches the driver, however
many rows there are. A text so common that it outweighs a whole shard still stays in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import Scratch

CELLS = 1 << 16
ROW_BYTES = 16


def smallest_capacity_cuts(sizes: list[int], parts: int) -> list[int]:
    """Start index of each part but the first when ordered ``sizes`` are cut into at most
    ``parts`` contiguous parts whose largest sum is as small as possible."""
    def cuts(capacity: int) -> list[int]:
        found, filled = [], 0
        for i, size in enumerate(sizes):
            if filled + size > capacity:
                found.append(i)
                filled = 0
            filled += size
        return found

    low, high = max(sizes, default=0), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(cuts(middle)) < parts:
            high = middle
        else:
            low = middle + 1
    return cuts(low)


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id",
                  text_column: str = "text", cells: int = CELLS) -> DataFrame:
    """``(id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    ``size`` is the text's UTF-8 length plus a fixed cost per row; a null text counts as an
    empty one. ``slot`` numbers the rows of a shard from 0 without gaps. Repeated rows and
    repeated or null ids are separate rows; an empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_column), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(cells)).cast("int").alias("_cell"),
        F.spark_partition_id().alias("_part"))
    # Stored once: slots are counted per input partition, so the partition must stay fixed.
    rows = Scratch(spark, "shards").store(rows, "rows")
    weights = {r["_cell"]: r["size"]
               for r in rows.groupBy("_cell").agg(F.sum("size").alias("size")).collect()}
    order = sorted(weights)
    starts = [order[i] for i in smallest_capacity_cuts([weights[c] for c in order], shards)]
    # The shard is the number of cuts at or before the row's cell.
    shard = sum((F.when(F.col("_cell") >= s, 1).otherwise(0) for s in starts), F.lit(0))
    rows = rows.withColumn("shard", shard.cast("int"))
    counts = rows.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_part",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("shard", "_part").orderBy(F.col(id_column), "text_crc32")
    return (rows.withColumn("_rank", F.row_number().over(within) - 1)
            .join(offsets, ["shard", "_part"])
            .select(id_column, "size", "text_crc32", "shard",
                    (F.col("_before") + F.col("_rank")).cast("long").alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int, id_column: str = "doc_id",
                 text_column: str = "text") -> None:
    """Write ``docs`` to ``path`` with one folder per shard; equal texts share a folder.
    ``id_column`` must be unique."""
    placed = assign_shards(docs, shards, id_column, text_column).select(id_column, "shard", "slot")
    docs.join(placed, id_column).write.partitionBy("shard").parquet(path)
