"""Groups of documents whose sets of word shingles are nearly equal.

Two documents are linked when their shingle sets have a Jaccard similarity of at least 0.8.
No such pair is missed, and none is compared without a reason:

1. Every shingle flips bits in one segment of a long parity sketch. A shingle that only one
   of two sets holds changes one segment at most, so the number of differing segments is a
   lower bound on the size of the sets' symmetric difference. Sets are sketched per size
   band, with as many segments as their sizes need.
2. Linked sets differ in at most ``d`` shingles, a ninth of their joint size. Each set
   therefore only announces its first ``d + 1`` non-empty segments in a common order: one of
   them must be equal in both sets (pigeonhole principle). Segments with the most uncommon
   shingles come first, so boilerplate brings few documents together.
3. Sets that meet in a segment are first compared with one of them only; then the pairs that
   are not yet in one group are compared. A group of many near copies thus mostly costs one
   comparison per copy. Pairs first meet as short sketches of the whole sets, whose differing
   bits bound the difference from below; common shingles are counted only where these allow
   a link.

Equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.words import mix, shingle_sets
from cohortkit.operators.graph import connected_components
from cohortkit.session import Scratch

MIN_PERCENT = 80
#: Most frequent shingles that are known as common; the rest of the corpus doesn't add to it.
COMMON_SHINGLES = 1 << 16

SKETCH_WORDS = 16

_SEGMENT_SALT, _NODE_SALT = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def node_of(shingles: np.ndarray) -> int:
    """A 64-bit name of a shingle set."""
    total = mix(shingles ^ _NODE_SALT).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].astype(np.int64))


def max_difference(size: int) -> int:
    """The largest symmetric difference of a set of ``size`` and a set linked with it."""
    largest = 100 * size // MIN_PERCENT
    return (100 - MIN_PERCENT) * (size + largest) // (100 + MIN_PERCENT)


def segments_in(band: int) -> int:
    """Segments of the sketch for sizes from ``2**band`` up to twice that.

    With more of them, each holds fewer shingles. Documents around a shared template would meet
    less often, but others that share a few rare shingles far more often.
    """
    top = 2 << band
    return top * 16 if band < 6 else int(top / 2.8)


def announced(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Fingerprints of the segments that a set announces. ``common`` is sorted."""
    size, out = len(shingles), []
    place = np.minimum(np.searchsorted(common, shingles), max(len(common) - 1, 0))
    rare = common[place] != shingles if len(common) else np.ones(size, bool)
    band = size.bit_length() - 1
    spread = mix(shingles ^ _SEGMENT_SALT)
    # A set near the top of its band may be linked with one in the next.
    for b in (band, band + 1) if 100 * size // MIN_PERCENT >= 2 << band else (band,):
        segment = (spread >> np.uint64(20)) % np.uint64(segments_in(b))
        order = np.argsort(segment, kind="stable")
        ordered = segment[order]
        starts = np.flatnonzero(np.diff(ordered, prepend=ordered[:1] + np.uint64(1)))
        parity = np.bitwise_xor.reduceat(spread[order], starts)
        uncommon = np.add.reduceat(rare[order].astype(np.int64), starts)
        prints = mix(parity + ordered[starts] * _NODE_SALT + np.uint64(b))
        first = np.lexsort((prints, -uncommon))[:max_difference(size) + 1]
        out.append(prints[first])
    return np.concatenate(out)


def _small(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that fewer sets are in memory at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Node and size of each row's set, and shingles that are frequent in the batch."""
    names = ["id", "node", "n", "shingle"]
    for batch in _small(batches):
        ids = batch.column("id")
        nodes, sizes, sets = [], [], {}
        for shingles in shingle_sets(t.as_py() for t in batch.column("text")):
            nodes.append(node_of(shingles) if len(shingles) else None)
            sizes.append(len(shingles))
            if len(shingles):
                sets[nodes[-1]] = shingles
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
             pa.nulls(len(nodes), pa.int64())], names)
        if sets:
            shingles, counts = np.unique(np.concatenate(list(sets.values())), return_counts=True)
            often = counts >= max(4, len(sets) // 100)
            found = int(often.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(found, ids.type), pa.nulls(found, pa.int64()),
                 pa.array(counts[often]), pa.array(shingles[often].astype(np.int64))], names)


def _announce(common):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.sort(np.array(common.value, np.int64).astype(np.uint64))
        for batch in _small(batches):
            seen: set[int] = set()
            prints, nodes, sizes = [], [], []
            for shingles in shingle_sets(t.as_py() for t in batch.column("text")):
                if len(shingles) and (node := node_of(shingles)) not in seen:
                    seen.add(node)
                    prints.append(announced(shingles, known))
                    nodes.append(node)
                    sizes.append(len(shingles))
            if nodes:
                counts = [len(p) for p in prints]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(prints).astype(np.int64)),
                     pa.array(np.repeat(np.array(nodes, np.int64), counts)),
                     pa.array(np.repeat(np.array(sizes, np.int64), counts))],
                    ["segment", "node", "n"])
    return run


def sketch_of(shingles: np.ndarray) -> np.ndarray:
    """Parities of the number of shingles that fall on each of 64 * SKETCH_WORDS bits."""
    places = (mix(shingles) >> np.uint64(7)) % np.uint64(64 * SKETCH_WORDS)
    odd = np.bincount(places.astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


_SET = pa.struct([("sketch", pa.list_(pa.int64())), ("shingles", pa.list_(pa.int64()))])


@F.arrow_udf(T.StructType([T.StructField("sketch", T.ArrayType(T.LongType())),
                           T.StructField("shingles", T.ArrayType(T.LongType()))]))
def _sets(texts: pa.Array, nodes: pa.Array) -> pa.Array:
    """The sets of texts; null where a text's set isn't the wanted node."""
    return pa.array([{"sketch": sketch_of(s), "shingles": s.astype(np.int64)}
                     if len(s) and node_of(s) == node else None for s, node in
                     zip(shingle_sets(t.as_py() for t in texts), nodes.to_pylist())], _SET)


def _sizes_fit(a: Column, b: Column) -> Column:
    return (100 * a >= MIN_PERCENT * b) & (100 * b >= MIN_PERCENT * a)


def _may_link(a: str, b: str) -> Column:
    """Whether sizes and sketches of two sets, in columns with these prefixes, allow a link."""
    sizes = [F.col(f"{p}n") for p in (a, b)]
    bits = sum(F.bit_count(F.col(f"{a}sketch")[i].bitwiseXOR(F.col(f"{b}sketch")[i]))
               for i in range(SKETCH_WORDS))
    return (_sizes_fit(*sizes)
            & ((100 + MIN_PERCENT) * bits <= (100 - MIN_PERCENT) * (sizes[0] + sizes[1])))


def _with_sets(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """``pairs`` with the size and ``column`` of both sets."""
    for end in ("src", "dst"):
        pairs = pairs.join(sets.select(F.col("node").alias(end), F.col("n").alias(f"{end}_n"),
                                       F.col(column).alias(f"{end}_{column}")), end)
    return pairs


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``(src, dst)`` of ``pairs`` that are linked."""
    both = F.size(F.array_intersect("src_shingles", "dst_shingles"))
    return _with_sets(pairs, sets, "shingles").filter(
        100 * both >= MIN_PERCENT * (F.col("src_n") + F.col("dst_n") - both)).select("src", "dst")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row: the size of its shingle set and the
    smallest id that links lead to from it, its own included.

    Null and empty texts have empty sets and are linked with nothing, also not with each
    other. Repeated rows are linked as equal texts; rows without an id get no component
    unless an equal or linked text has an id.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    texts = docs.select(F.col(id_column).alias("id"),
                        F.col(text_column).cast("binary").alias("text"))
    id_type = docs.schema[id_column].dataType.simpleString()
    described = scratch.store(texts.mapInArrow(
        _describe, f"id {id_type}, node bigint, n bigint, shingle bigint"), "described")
    common = described.filter("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("n").alias("n")) \
        .orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES)
    common = spark.sparkContext.broadcast([r["shingle"] for r in common.collect()])
    rows = described.filter("shingle IS NULL").drop("shingle")
    nodes = rows.filter("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("id"))

    same = "PARTITION BY segment"
    met = scratch.store(
        texts.select("text").mapInArrow(_announce(common), "segment bigint, node bigint, n bigint")
        .selectExpr("*", f"min(node) OVER ({same}) AS low", f"max(node) OVER ({same}) AS high")
        .filter("low < high").select("segment", "node", "n").distinct(), "met")
    wanted = nodes.join(met.select("node", "n").distinct(), "node")
    sets = scratch.store(
        texts.join(wanted, "id").select("node", "n", _sets("text", "node").alias("s"))
        .filter("s IS NOT NULL").select("node", "n", "s.*").dropDuplicates(["node"]), "sets")

    hubs = met.groupBy("segment").agg(F.min_by("node", F.xxhash64("node")).alias("hub"))
    pairs = met.join(hubs, "segment").filter("node != hub").select(
        F.least("node", "hub").alias("src"), F.greatest("node", "hub").alias("dst")).distinct()
    pairs = _with_sets(pairs, sets, "sketch").filter(_may_link("src_", "dst_")).select("src", "dst")
    links = scratch.store(_linked(pairs, sets), "hub-links")

    groups = connected_components(links)
    placed = met.join(groups, "node", "left").select(
        "segment", "node", F.coalesce("component", "node").alias("group"))
    mixed = placed.groupBy("segment").agg(F.min("group").alias("a"), F.max("group").alias("b"))
    apart = placed.join(mixed.filter("a < b").select("segment"), "segment") \
        .join(sets.select("node", "n", "sketch"), "node")
    a, b = apart.alias("a"), apart.alias("b")
    pairs = a.join(b, (F.col("a.segment") == F.col("b.segment")) & (F.col("a.node") < F.col("b.node"))
                   & (F.col("a.group") != F.col("b.group")) & _may_link("a.", "b."))
    pairs = pairs.select(F.col("a.node").alias("src"), F.col("b.node").alias("dst")).distinct()
    links = links.unionByName(scratch.store(_linked(pairs, sets), "more-links"))

    linked = connected_components(links).join(nodes, "node")
    smallest = linked.groupBy("component").agg(F.min("id").alias("smallest"))
    named = linked.join(smallest, "component").select("node", "smallest")
    ids = nodes.join(named, "node", "left").select("node", F.coalesce("smallest", "id").alias("first"))
    ids = scratch.store(ids, "groups")
    scratch.remove("met", "sets", "hub-links", "more-links")
    return rows.join(ids, "node", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("first")).alias("component_id"))


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their group, and rows without one.

    Different texts under one id are judged apart, the one with the smaller hash first.
    Whole rows that are repeated stay or go together.
    """
    own, text_hash = F.col(id_column), F.xxhash64(text_column)
    keyed = docs.select(F.when(own.isNotNull(), F.struct(own.alias("id"), text_hash.alias("hash")))
                        .alias("row"), F.col(text_column).alias("text"))
    groups = near_duplicate_groups(keyed, "row", "text")
    extra = groups.filter("component_id != row").select("row.*").distinct()
    return docs.join(extra, (own == extra["id"]) & (text_hash == extra["hash"]), "left_anti")
