"""Roster linkage jobs: deduplication, id checks, crosswalk linking and accepted links."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import graph as G
from cohortkit.operators import linkage as K
from cohortkit.plans.common import default_output, inputs
from cohortkit.sources import replace_table


def deduplicated_roster(spark: SparkSession, root: str) -> DataFrame:
    return K.dedupe_roster(inputs(spark, root).service_roster)


def roster_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    return K.duplicate_audit(inputs(spark, root).service_roster)


def roster_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return K.duplicate_rows(inputs(spark, root).service_roster)


def roster_id_completeness(spark: SparkSession, root: str) -> DataFrame:
    return K.id_completeness(deduplicated_roster(spark, root))


def roster_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return K.id_conflicts(deduplicated_roster(spark, root))


def roster_conflict_flags(spark: SparkSession, root: str) -> DataFrame:
    return K.conflict_flags(deduplicated_roster(spark, root))


def crosswalk_agreement(spark: SparkSession, root: str) -> DataFrame:
    t = inputs(spark, root)
    return K.crosswalk_agreement(t.service_roster, t.concordance, t.welfare_numbers)


def welfare_route_agreement(spark: SparkSession, root: str) -> DataFrame:
    t = inputs(spark, root)
    return K.welfare_route_agreement(K.dedupe_roster(t.service_roster), t.welfare_numbers)


def roster_link_resolve(spark: SparkSession, root: str) -> DataFrame:
    t = inputs(spark, root)
    flagged = K.conflict_flags(K.dedupe_roster(t.service_roster))
    return K.resolve_links(flagged, t.concordance, t.welfare_numbers)


def link_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return K.link_quality_summary(roster_link_resolve(spark, root))


def link_accept(spark: SparkSession, root: str) -> DataFrame:
    t = inputs(spark, root)
    return K.accept_links(roster_conflict_flags(spark, root), t.concordance, t.welfare_numbers)


def accepted_roster(spark: SparkSession, root: str) -> DataFrame:
    """The accepted links with everything that is known of their roster rows."""
    t = inputs(spark, root)
    return K.accepted_rows(roster_conflict_flags(spark, root), t.concordance, t.welfare_numbers)


def crosswalk_attach(spark: SparkSession, root: str) -> DataFrame:
    t = inputs(spark, root)
    return K.attach_person(t.service_roster, t.concordance)


def roster_id_components(spark: SparkSession, root: str) -> DataFrame:
    return G.roster_components(deduplicated_roster(spark, root))


def crosswalk_person_clusters(spark: SparkSession, root: str) -> DataFrame:
    t = inputs(spark, root)
    return G.person_clusters(t.concordance, t.welfare_numbers)


DIAGNOSTICS = ("duplicate_audit", "id_completeness", "crosswalk_agreement",
               "welfare_route_agreement", "link_quality_summary")


def build_roster_links(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """End-to-end linkage of the service roster.

    Inputs are checked against their declared schemas first. The deduplicated roster,
    its flags and the resolved links are written once and reused by every diagnostic, which is
    written under ``out_dir/diagnostics``; the accepted links go to
    ``out_dir/accepted_links``, replacing the previous version. Returns the stored
    accepted links.
    """
    t = inputs(spark, root)
    roster, concordance, welfare = t.service_roster, t.concordance, t.welfare_numbers
    dedup_path = os.path.join(out_dir, "deduplicated_roster")
    replace_table(K.dedupe_roster(roster), dedup_path)
    dedup = spark.read.parquet(dedup_path)
    flagged_path = os.path.join(out_dir, "flagged_roster")
    replace_table(K.conflict_flags(dedup), flagged_path)
    flagged = spark.read.parquet(flagged_path)
    resolved_path = os.path.join(out_dir, "resolved_links")
    replace_table(K.resolve_links(flagged, concordance, welfare), resolved_path)
    resolved = spark.read.parquet(resolved_path)
    checks = {
        "duplicate_audit": K.duplicate_audit(roster),
        "id_completeness": K.id_completeness(dedup),
        "crosswalk_agreement": K.crosswalk_agreement(roster, concordance, welfare),
        "welfare_route_agreement": K.welfare_route_agreement(dedup, welfare),
        "link_quality_summary": K.link_quality_summary(resolved),
    }
    for name, df in checks.items():
        replace_table(df.coalesce(1), os.path.join(out_dir, "diagnostics", name))
    accepted_path = os.path.join(out_dir, "accepted_links")
    replace_table(K.accept_links(flagged, concordance, welfare), accepted_path)
    return spark.read.parquet(accepted_path)


def roster_link_build(spark: SparkSession, root: str) -> DataFrame:
    return build_roster_links(spark, root, default_output(spark, "roster_links"))
