"""Qualification jobs: the award table, highest-level histories and the panel refresh."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortkit import presets as P
from cohortkit.operators import attainment as A
from cohortkit.plans.common import default_output, inputs
from cohortkit.session import Scratch
from cohortkit.sources import publish_view, reads_from, replace_table

AWARD_VIEW = "qualification_awards"


def census_awards(spark: SparkSession, root: str) -> DataFrame:
    return A.census_awards(inputs(spark, root).survey_returns)


def yearly_awards(spark: SparkSession, root: str) -> DataFrame:
    return A.yearly_awards(inputs(spark, root).education_records)


def leaver_awards(spark: SparkSession, root: str) -> DataFrame:
    return A.leaver_awards(inputs(spark, root).education_records)


def counter_awards(spark: SparkSession, root: str) -> DataFrame:
    return A.counter_awards(inputs(spark, root).education_records)


def award_history(spark: SparkSession, root: str) -> DataFrame:
    t = inputs(spark, root)
    return A.award_history(t.survey_returns, t.education_records)


def award_history_build(spark: SparkSession, root: str, view: str = AWARD_VIEW) -> DataFrame:
    """The award table, published as a view for later jobs (replacing an earlier one)."""
    return publish_view(award_history(spark, root), view)


def highest_level_spells(spark: SparkSession, root: str) -> DataFrame:
    return A.highest_level_spells(award_history(spark, root))


def quarterly_highest(spark: SparkSession, root: str) -> DataFrame:
    return A.quarterly_highest(award_history(spark, root), P.PANEL_QUARTERS)


def level_bands(spark: SparkSession, root: str) -> DataFrame:
    return A.level_bands(quarterly_highest(spark, root))


def provider_entities(spark: SparkSession, root: str) -> DataFrame:
    return A.provider_entities(quarterly_highest(spark, root))


def refresh_panel(panel: DataFrame, bands: DataFrame) -> DataFrame:
    """Band columns on ``panel`` replaced from ``bands`` (unique per person and quarter)."""
    return A.refresh_columns(panel, bands, ["person_id", "quarter"], A.BAND_COLUMNS)


def build_qualification_panel(spark: SparkSession, root: str, panel: DataFrame,
                              out_dir: str) -> DataFrame:
    """Write the provider entity table and the refreshed panel under ``out_dir``.

    Both outputs are derived from one staged copy of the quarterly highest levels. The band
    rows are checked to be unique per person and quarter before anything is written under
    ``out_dir``. The panel is written to ``out_dir/panel``, which must not be where
    ``panel`` is read from; a rerun writes identical rows. Returns the stored panel.
    """
    panel_path = os.path.join(out_dir, "panel")
    if reads_from(panel, panel_path):
        raise ValueError(f"the refreshed panel would overwrite its own input at {panel_path}")
    scratch = Scratch(spark, "qualification-panel")
    try:
        quarterly = scratch.store(quarterly_highest(spark, root), "quarterly_highest")
        bands = A.level_bands(quarterly)
        A.assert_unique(bands, ["person_id", "quarter"])
        replace_table(A.provider_entities(quarterly), os.path.join(out_dir, "provider_entities"))
        replace_table(refresh_panel(panel, bands), panel_path)
    finally:
        scratch.remove()
    return spark.read.parquet(panel_path)


def qualification_panel_build(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the band columns of the person-quarter panel built from ``people``."""
    panel = A.quarter_panel(inputs(spark, root).people, P.PANEL_QUARTERS)
    return build_qualification_panel(spark, root, panel,
                                     default_output(spark, "qualification_panel"))
