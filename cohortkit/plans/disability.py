"""Disability jobs: recoded sources, observations and dated spells per measure.

Each ``(spark, root)`` function reads the input tables under ``root`` and returns a
lazy DataFrame. :func:`build_disability_spells` is the end-to-end job that stores the
observation table clustered by person and the spells split by measure.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortkit import presets as P
from cohortkit.operators import disability as D
from cohortkit.plans.common import default_output, inputs
from cohortkit.session import Scratch
from cohortkit.sources import (append_typed, publish_split_views, write_clustered, write_split)

MEASURE_TYPES = P.MEASURES + ("any",)


def census_disability_recode(spark: SparkSession, root: str) -> DataFrame:
    return D.census_disability(inputs(spark, root).survey_returns)


def survey_disability_recode(spark: SparkSession, root: str) -> DataFrame:
    return D.survey_disability(inputs(spark, root).survey_returns)


def care_assessment_recode(spark: SparkSession, root: str) -> DataFrame:
    return D.care_disability(inputs(spark, root).care_assessments)


def disability_observations(spark: SparkSession, root: str) -> DataFrame:
    t = inputs(spark, root)
    return D.observations(t.survey_returns, t.care_assessments)


def overall_severity(spark: SparkSession, root: str) -> DataFrame:
    return D.overall_severity(disability_observations(spark, root))


def latest_observation(spark: SparkSession, root: str) -> DataFrame:
    return D.latest_observation(overall_severity(spark, root))


def measures_to_long(spark: SparkSession, root: str) -> DataFrame:
    return D.measures_to_long(overall_severity(spark, root))


def observation_spells(spark: SparkSession, root: str) -> DataFrame:
    return D.observation_spells(measures_to_long(spark, root))


def support_needs_measures(spark: SparkSession, root: str) -> DataFrame:
    """Needs of disability service clients as functional measures, dated by assessment."""
    t = inputs(spark, root)
    return D.support_need_measures(t.support_needs, t.needs_assessments)


def condensed_spells(spark: SparkSession, root: str) -> DataFrame:
    return D.condensed_spells(measures_to_long(spark, root))


def measure_spell_views(spark: SparkSession, root: str, measure: str = "walking") -> DataFrame:
    return D.measure_spells(observation_spells(spark, root), measure)


def all_source_spells(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty spells with support needs as a further source: one level per person,
    measure and date."""
    t = inputs(spark, root)
    recoded = (D.survey_returns_disability(t.survey_returns)
               .unionByName(D.care_disability(t.care_assessments))
               .unionByName(D.support_need_measures(t.support_needs, t.needs_assessments)))
    scored = D.overall_severity(D.collapse_observations(recoded))
    return D.non_empty(D.observation_spells(D.measures_to_long(scored)))


def build_disability_spells(spark: SparkSession, root: str, out_dir: str,
                            buckets: int | None = None,
                            view_prefix: str = "functional_disability_",
                            support_needs: bool = False,
                            keep_empty: bool = True) -> DataFrame:
    """End-to-end disability build.

    1. Append the recoded sources to a typed staging table (one folder per run); the
       census and survey recodes come from one scan of the survey returns.
    2. Collapse, score and drop observations with no measure; store them as the
       observation table, bucketed and sorted by person.
    3. Reshape and close spells from the stored observations; store the spells
       split by measure and publish one view per measure.

    Inputs are checked against their declared schemas before anything is written.
    Outputs are replaced on every run. Returns the spells as read back from storage.

    ``support_needs`` adds the needs of disability service clients as a source; without
    ``keep_empty``, spells that end before they start are left out.
    """
    t = inputs(spark, root)
    parts = [D.survey_returns_disability(t.survey_returns), D.care_disability(t.care_assessments)]
    if support_needs:
        parts.append(D.support_need_measures(t.support_needs, t.needs_assessments))
    scratch = Scratch(spark, "disability")
    staging = scratch.path("recoded")
    for part in parts:
        append_typed(part, staging, D.OBSERVATION_SCHEMA)
    staged = spark.read.schema(D.OBSERVATION_SCHEMA).parquet(staging)
    scored = D.overall_severity(D.collapse_observations(staged))
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    obs_path = os.path.join(out_dir, "observations")
    write_clustered(scored, obs_path, "person_id", n_buckets,
                    table_name=f"{view_prefix}observations")
    scratch.remove()
    stored = spark.table(f"{view_prefix}observations")
    spells = D.observation_spells(D.measures_to_long(stored))
    if not keep_empty:
        spells = D.non_empty(spells)
    spells_path = os.path.join(out_dir, "spells")
    write_split(spells, spells_path, "func_disability_type")
    publish_split_views(spark, spells_path, "func_disability_type", MEASURE_TYPES,
                        prefix=view_prefix)
    return spark.read.parquet(spells_path).select(*D.SPELL_COLUMNS)


def disability_spells_build(spark: SparkSession, root: str) -> DataFrame:
    return build_disability_spells(spark, root, default_output(spark, "disability_spells"))


def build_all_source_disability(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """The disability build with support needs as a further source and no empty spells."""
    return build_disability_spells(spark, root, out_dir, view_prefix="all_source_disability_",
                                   support_needs=True, keep_empty=False)


def all_source_disability_build(spark: SparkSession, root: str) -> DataFrame:
    return build_all_source_disability(spark, root,
                                       default_output(spark, "all_source_disability"))
