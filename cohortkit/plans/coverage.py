"""Coverage report jobs: linked roster persons against the cohort, for one report year."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import presets as P
from cohortkit.operators import attainment as A
from cohortkit.operators import cohort as C
from cohortkit.operators import coverage as V
from cohortkit.plans import attainment, cohort, disability, linkage
from cohortkit.plans.common import default_output, inputs
from cohortkit.sources import checkpointed, replace_table


def resident_flag(spark: SparkSession, root: str) -> DataFrame:
    t = inputs(spark, root)
    return V.resident_flag(linkage.link_accept(spark, root), t.residence_spells, t.people)


def cohort_capture(spark: SparkSession, root: str) -> DataFrame:
    return V.cohort_capture(resident_flag(spark, root), cohort.cohort_frame(spark, root))


def source_overlap(spark: SparkSession, root: str, mode: str = "present") -> DataFrame:
    return V.source_overlap(cohort.cohort_frame(spark, root), mode)


def population_funnel(spark: SparkSession, root: str) -> DataFrame:
    return V.population_funnel(cohort_capture(spark, root))


def capture_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return V.capture_crosstab(cohort_capture(spark, root))


def demographic_profile(spark: SparkSession, root: str) -> DataFrame:
    t = inputs(spark, root)
    members = cohort.cohort_frame(spark, root)
    capture = V.cohort_capture(resident_flag(spark, root), members)
    return V.demographic_profile(capture, V.source_overlap(members), t.people)


def _report(spark: SparkSession, root: str, count: V.Counter,
            links: DataFrame | None = None, members: DataFrame | None = None) -> DataFrame:
    t = inputs(spark, root)
    links = links if links is not None else linkage.link_accept(spark, root)
    if members is None:
        members = checkpointed(cohort.cohort_frame(spark, root))
    capture = checkpointed(V.cohort_capture(
        V.resident_flag(links, t.residence_spells, t.people), members))
    return V.coverage_report(capture, V.source_overlap(members), t.people, count=count)


def build_coverage_report(spark: SparkSession, root: str, out_dir: str,
                          links: DataFrame | None = None,
                          members: DataFrame | None = None) -> DataFrame:
    """Write the coverage report to ``out_dir/coverage_report`` (replacing it).

    ``links`` and ``members`` are the accepted roster links and the cohort, normally
    the stored outputs of the linkage and cohort builds; when omitted they are
    computed from the tables under ``root``. The cohort and the capture table are
    checkpointed once and shared by the report parts.
    """
    path = os.path.join(out_dir, "coverage_report")
    replace_table(_report(spark, root, V.exact_count, links, members).coalesce(1), path)
    return spark.read.parquet(path).select(*V.REPORT_COLUMNS)


def coverage_report_build(spark: SparkSession, root: str) -> DataFrame:
    """The coverage report from the tables under ``root``, with the accepted links and
    the cohort computed on the way (the cohort once, checkpointed)."""
    return build_coverage_report(spark, root, default_output(spark, "coverage"))


def approx_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """The coverage report with HyperLogLog distinct counts, for very large rosters."""
    return _report(spark, root, V.approximate_count)


def cohort_residence_funnel(spark: SparkSession, root: str,
                            year: int = P.REPORT_YEAR) -> DataFrame:
    """The population funnel for cohort members: how many are resident in ``year``,
    off the spine, or otherwise outside the resident population."""
    t = inputs(spark, root)
    members = cohort.cohort_frame(spark, root).select("person_id")
    return V.population_funnel(V.resident_flag(members, t.residence_spells, t.people, year))


def roster_branch_capture(spark: SparkSession, root: str) -> DataFrame:
    """How many linked roster persons each service branch has and how many of them the
    cohort found, to see whether capture differs by branch."""
    return V.branch_capture(linkage.accepted_roster(spark, root), cohort.cohort_frame(spark, root))


SIGNALS = (tuple(c for c, tag, _ in C.ALL_SOURCE_FLAGS if tag)
           + ("msd_pension", "msd_supplementary", "msd_lumpsum", "ir_prevemployee",
              "ir_currentemployee"))


def source_contribution(spark: SparkSession, root: str) -> DataFrame:
    """People each source finds, people only it finds, and how many of them are on the
    known roster, to decide which sources are worth keeping in the cohort."""
    return V.source_contribution(cohort.all_source_cohort(spark, root),
                                 linkage.link_accept(spark, root), SIGNALS)


def cohort_attainment_profile(spark: SparkSession, root: str,
                              quarters=P.PANEL_QUARTERS) -> DataFrame:
    """People per quarter, cohort membership and highest qualification level.

    ``in_cohort`` is 1 for cohort members out of defence employment a year before
    2021 (status_1_year_2021 = 1). Counting rows counts people, as the quarterly table
    has one row per person and quarter.
    """
    quarterly = A.quarterly_highest(attainment.award_history(spark, root), quarters)
    members = (cohort.cohort_frame(spark, root).filter(F.col("status_1_year_2021") == 1)
               .select("person_id", F.lit(1).alias("_member")))
    joined = quarterly.join(members, "person_id", "left")
    return (joined.groupBy("quarter", F.coalesce(F.col("_member"), F.lit(0)).alias("in_cohort"),
                           "qualification_level")
                  .agg(F.count("*").alias("n_people")))


def cohort_disability_prevalence(spark: SparkSession, root: str,
                                 on: dt.date = dt.date(2019, 12, 31)) -> DataFrame:
    """Cohort members out of defence employment in 2019 holding each level of each
    measure on ``on`` (empty spells hold on no date)."""
    members = (cohort.cohort_frame(spark, root).filter(F.col("status_2019") == 1)
               .select("person_id"))
    spells = disability.observation_spells(spark, root)
    held = spells.filter((F.col("startdate") <= F.lit(on)) & (F.col("finishdate") >= F.lit(on)))
    return (held.join(members, "person_id", "left_semi")
                .groupBy("func_disability_type", "func_disability_ind")
                .agg(F.count_distinct("person_id").alias("n_people")))

