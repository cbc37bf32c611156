"""The cohort: one row per person with any service signal.

Evidence rows, benefit ledger rows and qualifying payroll rows are stacked as one tall
table of per-person signals (each part filling only its own columns) and reduced by a
single ``groupBy(person_id)``: flags and the last payment take the maximum, first
receipt dates the minimum. That replaces a chain of per-source aggregations and left
joins with one shuffle on person, partial aggregation shrinks the large payroll table
map-side before it moves, and three-state flags stay intact: a person with no row of
a source gets NULL, never 0.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit import presets as P
from cohortkit.functions import flag, flag_or_null
from cohortkit.operators.payments import qualifying_payroll

# Evidence flag columns: (column, source tag or None for all sources, evidence field).
EVIDENCE_FLAGS = (
    ("occ_cen13", "CEN13", "occ_service"), ("occ_cen18", "CEN18", "occ_service"),
    ("occ_hlfs", "HLFS", "occ_service"), ("occ_gss", "GSS18", "occ_service"),
    ("occ_birth", "BIR", "occ_service"), ("occ_marriage", "MAR", "occ_service"),
    ("occ_civil", "CIV", "occ_service"), ("occ_death", "DEA", "occ_service"),
    ("occ_any", None, "occ_service"),
    ("ind_cen13", "CEN13", "ind_defence"), ("ind_cen18", "CEN18", "ind_defence"),
    ("ind_hlfs", "HLFS", "ind_defence"),
)
# The same with injury claims, visas, journeys and hospital stays in their places.
ALL_SOURCE_FLAGS = (EVIDENCE_FLAGS[:4]
                    + (("occ_acc", "ACC", "occ_service"), ("occ_immig", "IMMIG", "occ_service"),
                       ("occ_journey", "Cust", "occ_service"))
                    + EVIDENCE_FLAGS[4:8] + (("occ_hospital", "HOSP", "occ_service"),)
                    + EVIDENCE_FLAGS[8:])
BENEFIT_COLUMNS = ("msd_pension", "first_t1", "msd_supplementary", "first_t2", "msd_lumpsum",
                   "first_t3", "msd_anypayment")
PAYROLL_COLUMNS = ("ir_prevemployee", "ir_currentemployee", "employee2019", "employee2021")
MATRIX_COLUMNS = (("person_id",) + tuple(c for c, _, _ in EVIDENCE_FLAGS) + BENEFIT_COLUMNS
                  + PAYROLL_COLUMNS)
STATUS_COLUMNS = tuple(P.STATUS_CUTOFFS)


TIERS = {1: ("msd_pension", "first_t1"), 2: ("msd_supplementary", "first_t2"),
         3: ("msd_lumpsum", "first_t3")}
FIRST_DATES = ("first_t1", "first_t2", "first_t3")


def _signals(evidence: DataFrame, ledger: DataFrame, payroll: DataFrame,
             years: Mapping[str, int], flags: Sequence[tuple]) -> DataFrame:
    types = {c: "date" for c in FIRST_DATES + ("last_payment",)}
    wide = [c for c, _, _ in flags] + list(BENEFIT_COLUMNS) + list(years) \
        + ["last_payment"]

    def part(df: DataFrame, given: Mapping[str, Column]) -> DataFrame:
        return df.select("person_id", *[
            (given[c] if c in given else F.lit(None)).cast(types.get(c, "int")).alias(c)
            for c in wide])

    ev = {c: (F.col(field) if tag is None else F.when(F.col("source") == tag, F.col(field)))
          for c, tag, field in flags}
    bn = {"msd_anypayment": F.lit(1)}
    for tier, (flag_name, first_name) in TIERS.items():
        is_tier = F.col("tier_payment") == tier
        bn[flag_name] = flag(is_tier)
        bn[first_name] = F.when(is_tier, F.col("start_date"))
    pr = {name: flag_or_null(F.col("period_date").between(dt.date(y, 1, 1), dt.date(y, 12, 31)))
          for name, y in years.items()}
    pr["last_payment"] = F.col("period_date")
    return part(evidence, ev).unionByName(part(ledger, bn)).unionByName(part(payroll, pr))


def status_columns(last: Column, cutoffs: Mapping[str, dt.date] = P.STATUS_CUTOFFS) -> list[Column]:
    """0 if last paid on or after each cutoff, else 1; never paid (NULL) gives 1."""
    return [F.when(last >= F.lit(c), F.lit(0)).otherwise(F.lit(1)).alias(name)
            for name, c in cutoffs.items()]


def cohort(evidence: DataFrame, ledger: DataFrame, payroll: DataFrame,
           employer: int = P.DEFENCE_EMPLOYER, min_amount: Decimal = P.MIN_PAYMENT,
           current_from: dt.date = P.CURRENT_EMPLOYEE_FROM,
           years: Mapping[str, int] = P.ACTIVITY_YEARS,
           cutoffs: Mapping[str, dt.date] = P.STATUS_CUTOFFS,
           flags: Sequence[tuple] = EVIDENCE_FLAGS) -> DataFrame:
    """One row per person of the population: evidence flags, benefit and payroll
    summaries, and status at each cutoff.

    ``evidence`` has evidence-stack rows, ``ledger`` benefit-ledger rows and
    ``payroll`` raw payroll returns (only qualifying ones count). ``flags`` lists the
    evidence flag columns in order.
    """
    qualifying = qualifying_payroll(payroll, employer, min_amount)
    signals = _signals(evidence, ledger, qualifying, years, flags)
    names = [c for c in signals.columns if c != "person_id"]
    merged = signals.groupBy("person_id").agg(
        *[(F.min(c) if c in FIRST_DATES else F.max(c)).alias(c) for c in names])
    last = F.col("last_payment")
    paid = last.isNotNull()
    return merged.select(
        "person_id", *[c for c, _, _ in flags], *BENEFIT_COLUMNS,
        F.when(paid, flag(last < F.lit(current_from))).alias("ir_prevemployee"),
        F.when(paid, flag(last >= F.lit(current_from))).alias("ir_currentemployee"),
        *years, *status_columns(last, cutoffs))


def first_identification(evidence: DataFrame, ledger: DataFrame, spans: DataFrame) -> DataFrame:
    """The earliest dated signal of each person and the source it came from.

    ``spans`` is an employment span table, so the many payroll returns are already one row
    per person. A person without any dated signal has a NULL date and one of their sources.
    """
    signals = (evidence.select("person_id", "start_date", "source")
               .unionByName(ledger.select("person_id", "start_date", F.lit("MSD").alias("source")))
               .unionByName(spans.select("person_id", F.col("first_payment").alias("start_date"),
                                         F.lit("IR").alias("source"))))
    return signals.groupBy("person_id").agg(
        F.min("start_date").alias("first_date"),
        F.coalesce(F.min_by("source", "start_date"), F.min("source")).alias("source"))


def population(evidence: DataFrame, ledger: DataFrame, payroll: DataFrame,
               employer: int = P.DEFENCE_EMPLOYER, min_amount: Decimal = P.MIN_PAYMENT) -> DataFrame:
    """Everyone with evidence, a service benefit or a qualifying payroll return. Person ids
    are taken from the raw rows, so one shuffle of ids finds them."""
    return (evidence.select("person_id").unionByName(ledger.select("person_id"))
            .unionByName(qualifying_payroll(payroll, employer, min_amount).select("person_id"))
            .distinct())
