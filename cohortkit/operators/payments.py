"""Payroll and benefit summaries per person.

Payroll returns are monthly earnings per employee and employer. Only returns from the
defence employer above a minimum amount qualify; every qualifying row counts,
repeats and amendments included, and arrival order never matters. Benefit payments
come in three tiers that are unified into one ledger first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit import presets as P
from cohortkit.functions import code, flag, flag_or_null

LEDGER_COLUMNS = ("person_id", "tier_payment", "serv_code", "start_date", "end_date", "length",
                  "total_payment")


def qualifying_payroll(payroll: DataFrame, employer: int = P.DEFENCE_EMPLOYER,
                       min_amount: Decimal = P.MIN_PAYMENT) -> DataFrame:
    """Returns from ``employer`` paying more than ``min_amount`` (NULL amounts excluded)."""
    return payroll.filter((F.col("employer_id") == F.lit(employer))
                          & (F.col("gross_amt") > F.lit(min_amount)))


def employment_span(payroll: DataFrame, employer: int = P.DEFENCE_EMPLOYER,
                    min_amount: Decimal = P.MIN_PAYMENT) -> DataFrame:
    """First and last qualifying paid month per person."""
    return (qualifying_payroll(payroll, employer, min_amount)
            .groupBy("person_id")
            .agg(F.min("period_date").alias("first_payment"),
                 F.max("period_date").alias("last_payment")))


def _monthly(payroll: DataFrame, employer: int, min_amount: Decimal) -> DataFrame:
    """Qualifying pay per person and month.

    Pre-aggregating on (person, month) spreads a person with very many returns over
    many tasks and bounds each person's rows by the number of months they were paid,
    so the per-person window that follows stays small.
    """
    return (qualifying_payroll(payroll, employer, min_amount)
            .groupBy("person_id", "period_date")
            .agg(F.sum("gross_amt").alias("amount")))


def payroll_summary(payroll: DataFrame, employer: int = P.DEFENCE_EMPLOYER,
                    min_amount: Decimal = P.MIN_PAYMENT,
                    current_from: dt.date = P.CURRENT_EMPLOYEE_FROM,
                    years: Mapping[str, int] = P.ACTIVITY_YEARS) -> DataFrame:
    """Payroll summary per defence employee, one row each.

    ``first_payment`` and ``last_payment``; ``earnings_last12months``, the total over
    the year up to and including the last payment (both ends included, so up to 13
    months); ``ir_prevemployee`` / ``ir_currentemployee`` against ``current_from``; and
    one 1-or-NULL column per activity year.
    """
    monthly = _monthly(payroll, employer, min_amount)
    last = F.max("period_date").over(Window.partitionBy("person_id"))
    marked = monthly.withColumn("last", last)
    in_year = F.col("period_date") >= F.add_months(F.col("last"), -12)
    activity = [F.max(flag_or_null(F.col("period_date").between(
        dt.date(y, 1, 1), dt.date(y, 12, 31)))).alias(name) for name, y in years.items()]
    summary = marked.groupBy("person_id").agg(
        F.min("period_date").alias("first_payment"), F.max("period_date").alias("last_payment"),
        F.sum(F.when(in_year, F.col("amount"))).alias("earnings_last12months"), *activity)
    return summary.select(
        "person_id", "first_payment", "last_payment",
        F.coalesce(F.col("earnings_last12months"), F.lit(0).cast("decimal(28,2)"))
         .cast("decimal(28,2)").alias("earnings_last12months"),
        flag(F.col("last_payment") < F.lit(current_from)).alias("ir_prevemployee"),
        flag(F.col("last_payment") >= F.lit(current_from)).alias("ir_currentemployee"),
        *years)


def trailing_earnings(payroll: DataFrame, **kw) -> DataFrame:
    return payroll_summary(payroll, **kw).select(
        "person_id", "first_payment", "last_payment", "earnings_last12months",
        "ir_prevemployee", "ir_currentemployee")


def period_activity(payroll: DataFrame, employer: int = P.DEFENCE_EMPLOYER,
                    min_amount: Decimal = P.MIN_PAYMENT,
                    years: Mapping[str, int] = P.ACTIVITY_YEARS) -> DataFrame:
    """1 if the person was paid in each year, otherwise NULL (never 0)."""
    return (qualifying_payroll(payroll, employer, min_amount)
            .groupBy("person_id")
            .agg(*[F.max(flag_or_null(F.col("period_date").between(
                dt.date(y, 1, 1), dt.date(y, 12, 31)))).alias(name)
                for name, y in years.items()]))


def modal_employer(payroll: DataFrame, seed: DataFrame,
                   month: dt.date = P.MODAL_EMPLOYER_MONTH) -> DataFrame:
    """The employer paying the most distinct ``seed`` people in ``month`` (lowest id on
    ties); no row if none of them was paid that month.

    Only the month's returns are scanned. The seed is reduced to distinct people and
    semi-joined, so it never multiplies rows; counting is pre-aggregated per
    (employer, person) before the per-employer count, so a dominant employer is not a
    hot task.
    """
    month_rows = payroll.filter(F.col("period_date") == F.lit(month)).select("employer_id",
                                                                           "person_id")
    seeded = month_rows.join(seed.select("person_id").distinct(), "person_id", "left_semi")
    counts = seeded.groupBy("employer_id").agg(F.count_distinct("person_id").alias("n_people"))
    return counts.orderBy(F.desc("n_people"), F.asc("employer_id")).limit(1)


def benefit_ledger(benefits: DataFrame,
                   tier_codes: Mapping[int, Sequence[str]] = P.BENEFIT_TIER_CODES) -> DataFrame:
    """Service-related payments of all three tiers on one schema.

    Tiers 1 and 2 cover a period at a daily rate: ``length`` is the days paid and the
    total is days times rate. Tier 3 is a lump sum: the period runs from application
    to decision (negative when the decision came first).
    """
    serv = code("serv_code")
    keep = wide = None
    for tier, codes in tier_codes.items():
        cond = (F.col("tier") == tier) & serv.isin(list(codes))
        keep = cond if keep is None else keep | cond
        # Trimmed codes can't be pushed to the scan; this wider plain filter can.
        for c in codes:
            begins = (F.col("tier") == tier) & F.col("serv_code").startswith(c)
            wide = begins if wide is None else wide | begins
    lump = F.col("tier") == 3
    return benefits.filter(wide).filter(keep).select(
        "person_id", F.col("tier").alias("tier_payment"), "serv_code",
        F.when(lump, F.col("app_date")).otherwise(F.col("start_date")).alias("start_date"),
        F.when(lump, F.col("decision_date")).otherwise(F.col("end_date")).alias("end_date"),
        F.when(lump, F.datediff(F.col("decision_date"), F.col("app_date")))
         .otherwise(F.col("period_days")).cast("int").alias("length"),
        F.when(lump, F.col("lump_amt"))
         .otherwise(F.col("period_days") * F.col("daily_amt")).cast("decimal(18,2)")
         .alias("total_payment"))


def benefit_summary(ledger: DataFrame, tiers: Mapping[int, tuple[str, str]] | None = None) -> DataFrame:
    """Per recipient: a 0/1 flag and the first start date for each tier, plus
    ``msd_anypayment`` = 1."""
    tiers = tiers or {1: ("msd_pension", "first_t1"), 2: ("msd_supplementary", "first_t2"),
                      3: ("msd_lumpsum", "first_t3")}
    aggs = []
    for tier, (flag_name, first_name) in tiers.items():
        is_tier = F.col("tier_payment") == tier
        aggs += [F.max(flag(is_tier)).alias(flag_name),
                 F.min(F.when(is_tier, F.col("start_date"))).alias(first_name)]
    return (ledger.groupBy("person_id").agg(*aggs)
                  .withColumn("msd_anypayment", F.lit(1)))


def benefit_spans(ledger: DataFrame) -> DataFrame:
    """Earliest start and latest end per person and benefit code, across tiers."""
    return (ledger.groupBy("person_id", "serv_code")
                  .agg(F.min("start_date").alias("earliest_receipt"),
                       F.max("end_date").alias("latest_receipt")))


def benefit_timeline(summary: DataFrame, spans: DataFrame) -> DataFrame:
    """Days from the last defence payment to the first receipt of each benefit tier,
    for people with both; negative when the benefit began while still employed, NULL
    for a tier never received. ``summary`` is a benefit summary, ``spans`` an
    employment span table (both one row per person)."""
    joined = summary.join(spans.select("person_id", "last_payment"), "person_id", "inner")
    return joined.select(
        "person_id", "last_payment",
        *[c for t in (1, 2, 3) for c in (
            F.col(f"first_t{t}"),
            F.datediff(F.col(f"first_t{t}"), F.col("last_payment")).alias(f"days_to_t{t}"))])
