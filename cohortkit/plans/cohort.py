"""Cohort jobs: evidence, payroll and benefit summaries, the cohort and its outputs."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import cohort as C
from cohortkit.operators import evidence as E
from cohortkit.operators import lookups as L
from cohortkit.operators import occupation_texts as X
from cohortkit.operators import payments as M
from cohortkit.plans.common import default_output, inputs
from cohortkit.sources import Inputs, read_table, replace_table


@dataclass
class CohortParts:
    """The record sets the cohort is assembled from (all lazy)."""
    evidence: DataFrame
    ledger: DataFrame
    payroll: DataFrame


def cohort_parts(t: Inputs) -> CohortParts:
    return CohortParts(evidence=E.evidence_stack(t.survey_returns, t.registrations,
                                                 t.occupation_lookup),
                       ledger=M.benefit_ledger(t.benefit_payments), payroll=t.payroll_returns)


def coded_evidence(spark: SparkSession, root: str) -> DataFrame:
    return E.coded_evidence(inputs(spark, root).survey_returns)


def labour_survey_era_evidence(spark: SparkSession, root: str) -> DataFrame:
    return E.era_evidence(inputs(spark, root).survey_returns)


def registration_roles(spark: SparkSession, root: str) -> DataFrame:
    return E.registration_roles(inputs(spark, root).registrations)


def registration_text_evidence(spark: SparkSession, root: str) -> DataFrame:
    t = inputs(spark, root)
    return E.text_evidence(E.registration_roles(t.registrations), t.occupation_lookup)


def evidence_stack(spark: SparkSession, root: str) -> DataFrame:
    t = inputs(spark, root)
    return E.evidence_stack(t.survey_returns, t.registrations, t.occupation_lookup)


def text_code_profile(spark: SparkSession, root: str, term: str = "ARMY") -> DataFrame:
    t = inputs(spark, root)
    return E.text_code_profile(E.registration_roles(t.registrations), t.occupation_lookup, term)


def uncoded_occupation_texts(spark: SparkSession, root: str) -> DataFrame:
    t = inputs(spark, root)
    return E.uncoded_texts(E.registration_roles(t.registrations), t.occupation_lookup)


def occupation_text_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """For texts on registrations and hospital stays that the lookup lacks: its closest entries."""
    t = inputs(spark, root)
    texts = E.registration_roles(t.registrations).select("person_id", "occupation_text").unionByName(
        _stated_occupations(spark, root, "hospital").select("person_id", "occupation_text"))
    return X.text_suggestions(texts, t.occupation_lookup)


def text_match_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """People found through registrations if occupation texts had to equal the lookup exactly."""
    t = inputs(spark, root)
    evidence = E.text_evidence(E.registration_roles(t.registrations), t.occupation_lookup)
    others = (E.survey_evidence(t.survey_returns).select("person_id")
              .unionByName(M.benefit_ledger(t.benefit_payments).select("person_id"))
              .unionByName(M.qualifying_payroll(t.payroll_returns).select("person_id")))
    return X.text_match_sensitivity(evidence, t.occupation_lookup, others)


def text_versus_code_overlap(spark: SparkSession, root: str) -> DataFrame:
    return E.text_versus_code(evidence_stack(spark, root))


def modal_employer(spark: SparkSession, root: str) -> DataFrame:
    t = inputs(spark, root)
    seed = (E.coded_evidence(t.survey_returns)
            .filter((F.col("source") == "CEN18") & (F.col("occ_service") == 1)))
    return M.modal_employer(t.payroll_returns, seed)


def employment_span(spark: SparkSession, root: str) -> DataFrame:
    return M.employment_span(inputs(spark, root).payroll_returns)


def trailing_earnings(spark: SparkSession, root: str) -> DataFrame:
    return M.trailing_earnings(inputs(spark, root).payroll_returns)


def period_activity(spark: SparkSession, root: str) -> DataFrame:
    return M.period_activity(inputs(spark, root).payroll_returns)


def benefit_ledger(spark: SparkSession, root: str) -> DataFrame:
    return M.benefit_ledger(inputs(spark, root).benefit_payments)


def benefit_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.benefit_summary(benefit_ledger(spark, root))


def benefit_spans(spark: SparkSession, root: str) -> DataFrame:
    return M.benefit_spans(benefit_ledger(spark, root))


def _stated_occupations(spark: SparkSession, root: str, source: str) -> DataFrame:
    return inputs(spark, root).occupation_records.filter(F.col("source") == source)


def claim_text_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Injury claims whose occupation text names the armed forces."""
    claims = _stated_occupations(spark, root, "injury_claim")
    return E.claim_text_evidence(claims.withColumnRenamed("start_date", "lodgement_date"))


def journey_length_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Border journeys with a defence occupation code."""
    journeys = _stated_occupations(spark, root, "journey")
    return E.journey_length_evidence(journeys.withColumnRenamed("start_date", "journey_date"))


def visa_scheme_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Visa applications with a defence occupation, dated by their decision."""
    return E.visa_scheme_evidence(_stated_occupations(spark, root, "visa"),
                                  inputs(spark, root).visa_decisions)


def hospital_code_or_text_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Hospital stays whose occupation code or text marks defence work."""
    return E.hospital_evidence(_stated_occupations(spark, root, "hospital"),
                               inputs(spark, root).occupation_lookup)


def administrative_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Evidence rows from injury claims, visas, border journeys and hospital stays."""
    parts = [rows(spark, root).select(*E.EVIDENCE_COLUMNS) for rows in
             (claim_text_evidence, visa_scheme_evidence, journey_length_evidence,
              hospital_code_or_text_evidence)]
    return reduce(DataFrame.unionByName, parts)


def all_source_parts(spark: SparkSession, root: str) -> CohortParts:
    """The cohort's record sets with administrative evidence added."""
    p = cohort_parts(inputs(spark, root))
    return CohortParts(evidence=p.evidence.unionByName(administrative_evidence(spark, root)),
                       ledger=p.ledger, payroll=p.payroll)


def population_union(spark: SparkSession, root: str) -> DataFrame:
    p = cohort_parts(inputs(spark, root))
    return C.population(p.evidence, p.ledger, p.payroll)


def cohort_benefit_timeline(spark: SparkSession, root: str) -> DataFrame:
    """For people who left (or still hold) defence employment and received a service
    benefit: how long after their last defence payment each benefit tier began."""
    t = inputs(spark, root)
    summary = M.benefit_summary(M.benefit_ledger(t.benefit_payments))
    return M.benefit_timeline(summary, M.employment_span(t.payroll_returns))


def cohort_frame(spark: SparkSession, root: str) -> DataFrame:
    p = cohort_parts(inputs(spark, root))
    return C.cohort(p.evidence, p.ledger, p.payroll)


def evidence_matrix(spark: SparkSession, root: str) -> DataFrame:
    return cohort_frame(spark, root).select(*C.MATRIX_COLUMNS)


def status_at_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return cohort_frame(spark, root).select("person_id", *C.STATUS_COLUMNS)


def lookup_intake(spark: SparkSession, root: str) -> DataFrame:
    return intake_lookup(spark, root, default_output(spark, "occupation_lookup"))


def intake_lookup(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Validate the occupation lookup; write valid rows and the quarantine (with reasons)."""
    valid, quarantine = L.validate_lookup(read_table(spark, root, "occupation_lookup"))
    replace_table(quarantine, os.path.join(out_dir, "quarantine"))
    replace_table(valid, os.path.join(out_dir, "valid"))
    return spark.read.parquet(os.path.join(out_dir, "valid"))


def all_source_cohort(spark: SparkSession, root: str) -> DataFrame:
    """The cohort found by every source, administrative records included."""
    p = all_source_parts(spark, root)
    return C.cohort(p.evidence, p.ledger, p.payroll, flags=C.ALL_SOURCE_FLAGS)


def first_identification(spark: SparkSession, root: str) -> DataFrame:
    """When each member of the all-source cohort was first identified, and by which source."""
    p = all_source_parts(spark, root)
    return C.first_identification(p.evidence, p.ledger, M.employment_span(p.payroll))


COHORT_INPUTS = ("survey_returns", "registrations", "occupation_lookup", "payroll_returns",
                 "benefit_payments")


def build_cohort(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """End-to-end cohort build.

    Reads every input by its declared schema (failing before any write if a column is
    missing or mistyped), then writes three tables under ``out_dir``, each replacing
    the previous version: ``cohort``, ``cohort_2019`` (status_2019 = 1) and
    ``benefit_spans``. The subset is read back from the written cohort, so the cohort
    is computed once. Returns the stored cohort.
    """
    t = inputs(spark, root)
    for name in COHORT_INPUTS:
        getattr(t, name)
    p = cohort_parts(t)
    return _store_cohort(spark, C.cohort(p.evidence, p.ledger, p.payroll), p.ledger, out_dir)


def build_all_source_cohort(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """:func:`build_cohort` extended by injury claims, visas, border journeys and hospital
    stays, each with its own evidence flag. Writes the same three tables."""
    t = inputs(spark, root)
    for name in COHORT_INPUTS + ("occupation_records", "visa_decisions"):
        getattr(t, name)
    return _store_cohort(spark, all_source_cohort(spark, root),
                         M.benefit_ledger(t.benefit_payments), out_dir)


def _store_cohort(spark: SparkSession, members: DataFrame, ledger: DataFrame,
                  out_dir: str) -> DataFrame:
    cohort_path = os.path.join(out_dir, "cohort")
    replace_table(members, cohort_path)
    stored = spark.read.parquet(cohort_path)
    replace_table(stored.filter(F.col("status_2019") == 1), os.path.join(out_dir, "cohort_2019"))
    replace_table(M.benefit_spans(ledger), os.path.join(out_dir, "benefit_spans"))
    return stored


def cohort_build(spark: SparkSession, root: str) -> DataFrame:
    return build_cohort(spark, root, default_output(spark, "cohort"))


def all_source_cohort_build(spark: SparkSession, root: str) -> DataFrame:
    return build_all_source_cohort(spark, root, default_output(spark, "all_source_cohort"))
