"""Analysis jobs: the person-year dataset and the comparison of groups within it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import analysis as N
from cohortkit.operators import outcomes as O
from cohortkit.operators import payments as M
from cohortkit.operators import release as R
from cohortkit.plans import attainment, cohort, coverage, disability
from cohortkit.plans.common import default_output, inputs
from cohortkit.sources import replace_table


def analysis_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Residents of each analysis year with status, demographics, disability levels and
    highest qualification."""
    t = inputs(spark, root)
    return N.analysis_dataset(t.people, t.residence_spells,
                              cohort.all_source_cohort(spark, root),
                              disability.all_source_spells(spark, root),
                              attainment.highest_level_spells(spark, root))


def build_analysis_dataset(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the dataset to ``out_dir/analysis_dataset``, replacing the old one."""
    path = os.path.join(out_dir, "analysis_dataset")
    replace_table(analysis_dataset(spark, root), path)
    return spark.read.parquet(path)


def analysis_dataset_build(spark: SparkSession, root: str) -> DataFrame:
    return build_analysis_dataset(spark, root, default_output(spark, "analysis"))


def group_comparison_report(spark: SparkSession, root: str) -> DataFrame:
    """Disability and qualifications of former service members, serving members and
    everyone else, by age group."""
    return N.group_comparison(analysis_dataset(spark, root))


def adjusted_comparison_report(spark: SparkSession, root: str) -> DataFrame:
    """Former service members against what people of their age and sex lead one to expect."""
    return N.adjusted_comparison(analysis_dataset(spark, root))


def earnings_after_service(spark: SparkSession, root: str) -> DataFrame:
    """Who is paid by anyone, and how much, in each month since the last defence pay."""
    t = inputs(spark, root)
    leavers = M.trailing_earnings(t.payroll_returns).filter("ir_prevemployee = 1")
    return O.earnings_after_service(t.payroll_returns, leavers, t.residence_spells)


def build_outcome_indicators(spark: SparkSession, root: str, out_dir: str,
                             dataset: DataFrame | None = None) -> DataFrame:
    """Write yearly outcomes of the analysis dataset's people to
    ``out_dir/outcome_indicators``, replacing the old ones. The stored dataset can be given;
    else it is computed from the tables under ``root``."""
    t = inputs(spark, root)
    dataset = dataset if dataset is not None else analysis_dataset(spark, root)
    path = os.path.join(out_dir, "outcome_indicators")
    replace_table(O.outcome_indicators(dataset, t.payroll_returns, t.benefit_payments,
                                       t.occupation_records), path)
    return spark.read.parquet(path)


def outcome_indicators_build(spark: SparkSession, root: str) -> DataFrame:
    return build_outcome_indicators(spark, root, default_output(spark, "analysis"))


RELEASE_COLUMNS = ("report", "res_pop_2021", "col1", "val1", "year", "status", "age_group",
                   "outcome", "level", "suppressed", "n")


def build_report_release(spark: SparkSession, out_dir: str, coverage_report: DataFrame,
                         comparison: DataFrame) -> DataFrame:
    """Write both reports with protected counts to ``out_dir/report_release``, replacing the
    old table. Shares are left out, as they would reveal counts."""
    path = os.path.join(out_dir, "report_release")
    released = R.release_table({"coverage": (coverage_report, "n"),
                                "comparison": (comparison.drop("share"), "n_people")})
    replace_table(released.select(*RELEASE_COLUMNS), path)
    return spark.read.parquet(path)


def report_release_build(spark: SparkSession, root: str) -> DataFrame:
    return build_report_release(spark, default_output(spark, "release"),
                                coverage.coverage_report_build(spark, root),
                                group_comparison_report(spark, root))
