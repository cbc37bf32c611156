"""Connected components over shared ids, for spotting one person held under several keys.

Members of a group that share an id value are linked to the group's smallest member
only (a star), never to each other, so a value held by a third of all rows adds one
edge per row rather than all its pairs. Components are then found by alternating two
rewrites of the edge list, which keep components intact and turn each into a star around
its smallest node:

* large star: every node links its larger neighbours to the smallest node it sees;
* small star: every node links itself and its smaller neighbours to the smallest of them.

The number of rewrites grows with the logarithm of a chain's length. Each result is stored
as a table in the shared scratch space, so lineage stays short, size estimates stay true and
a lost executor repeats one rewrite at most. Only the table of the result is left at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.session import Scratch
from cohortkit.sources.sinks import checkpointed


def star_edges(members: DataFrame, node: str, keys: Sequence[str]) -> DataFrame:
    """Edges ``(src, dst)`` from every member to the smallest member sharing a non-NULL
    value of each key column. ``members`` has ``node`` and the key columns."""
    parts = []
    for key in keys:
        present = members.filter(F.col(key).isNotNull()).select(node, key)
        hubs = present.groupBy(key).agg(F.min(node).alias("_hub"))
        parts.append(present.join(hubs, key).filter(F.col(node) != F.col("_hub"))
                     .select(F.col(node).alias("src"), F.col("_hub").alias("dst")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = (both.groupBy("src").agg(F.min("dst").alias("_low"))
             .select("src", F.least("src", "_low").alias("_low")))
    return (both.filter(F.col("dst") > F.col("src")).join(least, "src")
            .select(F.col("dst").alias("src"), F.col("_low").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger node to the smaller one."""
    least = edges.groupBy("src").agg(F.min("dst").alias("_low"))
    moved = (edges.join(least, "src").filter(F.col("dst") != F.col("_low"))
             .select(F.col("dst").alias("src"), F.col("_low").alias("dst")))
    return moved.unionByName(least.withColumnRenamed("_low", "dst")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    low = F.xxhash64("src", "dst").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(low)).first())


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (and of ``nodes``, a one-column
    frame named ``node``), the component being its smallest node id."""
    spark = edges.sparkSession
    scratch = Scratch(spark, "components")
    given = scratch.store(edges.select("src", "dst"), "given")
    current = scratch.store(
        given.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct(), "stars-0")
    before, turn = _fingerprint(current), 0
    while True:
        turn += 1
        current = scratch.store(_small_star(_large_star(current)), f"stars-{turn}")
        scratch.remove(f"stars-{turn - 1}")
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    ids = given.select(F.explode(F.array("src", "dst")).alias("node"))
    if nodes is not None:
        ids = ids.unionByName(nodes.select("node"))
    found = scratch.store(
        ids.distinct().join(current.withColumnRenamed("src", "node"), "node", "left")
        .select("node", F.coalesce("dst", "node").alias("component")), "found")
    scratch.remove("given", f"stars-{turn}")
    return found


def _with_sizes(df: DataFrame, component: str) -> DataFrame:
    sizes = df.groupBy(component).agg(F.count("*").alias(f"{component}_size"))
    return df.join(sizes, component)


def roster_components(dedup: DataFrame,
                      ids: Sequence[str] = ("health_id", "welfare_id", "welfare_nbr")) -> DataFrame:
    """Deduplicated roster rows grouped by shared ids, directly or through a chain.

    Rows get a node id once and are checkpointed, so the ids stay fixed if a stage is
    recomputed. ``component`` is the smallest node id of the component.
    """
    cols = list(dedup.columns)
    rows = checkpointed(dedup.withColumn("_node", F.monotonically_increasing_id()))
    edges = star_edges(rows.withColumnRenamed("_node", "node"), "node", ids)
    labels = connected_components(edges, rows.select(F.col("_node").alias("node")))
    joined = rows.join(labels, rows["_node"] == labels["node"]).select(*cols, "component")
    return _with_sizes(joined, "component").select(*cols, "component", "component_size")


def person_clusters(concordance: DataFrame, welfare_numbers: DataFrame) -> DataFrame:
    """Persons linked by a shared health id (concordance), welfare id (either table) or
    welfare number (welfare number table), in clusters of two or more persons;
    ``cluster_id`` is the cluster's smallest person id."""
    members = (concordance.select("person_id", "health_id", "welfare_id",
                                  F.lit(None).cast("bigint").alias("welfare_nbr"))
               .unionByName(welfare_numbers.select("person_id",
                                                   F.lit(None).cast("bigint").alias("health_id"),
                                                   "welfare_id", "welfare_nbr")))
    edges = star_edges(members.withColumnRenamed("person_id", "node"), "node",
                       ["health_id", "welfare_id", "welfare_nbr"])
    labels = connected_components(edges).select(F.col("node").alias("person_id"),
                                                F.col("component").alias("cluster_id"))
    sized = _with_sizes(labels, "cluster_id")
    return sized.filter(F.col("cluster_id_size") >= 2).select(
        "person_id", "cluster_id", F.col("cluster_id_size").alias("cluster_size"))
