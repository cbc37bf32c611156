"""How people fare: pay and work after service, and yearly outcomes of every resident.

Days are counted as bits. A period sets the bits of its days in words of 64, and the words of a
person's year are combined with OR, so repeated and overlapping periods count once, in one
aggregation and without sorting anybody's rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit import presets as P
from cohortkit.functions import code

_WORDS = range(6)  # words of 64 bits that hold a year's days
PERIOD_KINDS = ("benefit", "hospital", "claim")


def monthly_pay(payroll: DataFrame, min_amount: Decimal = P.MIN_PAYMENT,
                keep: Sequence[str] = ()) -> DataFrame:
    """What each person was paid a month, over all employers, dated by the month's first day.

    Of several returns for one person, employer and month the last received counts, of equally
    late ones the largest. Amounts up to ``min_amount`` are left out, and months without any
    other. Columns of ``keep`` must depend on the person and are kept.
    """
    month = F.trunc("period_date", "month").alias("month")
    last = payroll.groupBy("person_id", *keep, "employer_id", month).agg(
        F.max(F.struct("received_ts", "gross_amt"))["gross_amt"].alias("amount"))
    return (last.filter(F.col("amount") > F.lit(min_amount)).groupBy("person_id", *keep, "month")
            .agg(F.sum("amount").cast("decimal(28,2)").alias("pay")))


def earnings_after_service(payroll: DataFrame, leavers: DataFrame, residence: DataFrame,
                           first_month: int = -12) -> DataFrame:
    """For each month since the last defence pay: how many people are resident, how many of
    them are paid by anyone, and the total and median of their pay.

    ``leavers`` has one row per person with ``last_payment``. Months are those that
    ``payroll`` covers, from ``first_month`` on. The months of a calendar are few, so they are
    read first; people are counted by last month and year before months are unfolded.
    """
    months = sorted(r.month for r in payroll.select(F.trunc("period_date", "month").alias("month"))
                    .distinct().collect() if r.month)
    years = sorted({m.year for m in months})
    since = lambda month, last: ((F.year(month) - F.year(last)) * 12 + F.month(month) - F.month(last))

    people = leavers.select("person_id", "last_payment")
    # Closed spells alone tell of a year; a year counts if a spell touches it.
    touched = F.filter(F.array(*map(F.lit, years)).cast("array<int>"), lambda y: (
        y >= F.year("start_date")) & (y <= F.year("end_date")))
    resident = (people.join(residence, "person_id")
                .select("person_id", "last_payment", F.explode(touched).alias("year")).distinct())
    by_year = resident.groupBy(F.trunc("last_payment", "month").alias("last"), "year").agg(
        F.count("*").alias("n"))
    in_year = F.filter(F.array(*map(F.lit, months)).cast("array<date>"),
                       lambda m: F.year(m) == F.col("year"))
    counted = by_year.select("last", "n", F.explode(in_year).alias("month")).groupBy(
        since(F.col("month"), F.col("last")).cast("int").alias("months_after")).agg(
            F.sum("n").alias("n_people"))

    pay = monthly_pay(payroll.join(people, "person_id"), keep=["last_payment"])
    paid = (pay.withColumn("year", F.year("month"))
            .join(resident.select("person_id", "year"), ["person_id", "year"])
            .groupBy(since(F.col("month"), F.col("last_payment")).cast("int").alias("months_after"))
            .agg(F.count("*").alias("n_paid"), F.sum("pay").alias("total_pay"),
                 F.median("pay").alias("median_pay")))
    return (counted.filter(F.col("months_after") >= first_month).join(paid, "months_after", "left")
            .select("months_after", "n_people", F.coalesce("n_paid", F.lit(0)).alias("n_paid"),
                    F.coalesce("total_pay", F.lit(0)).cast("decimal(28,2)").alias("total_pay"),
                    "median_pay"))


def _within(periods: DataFrame, years: Sequence[int]) -> DataFrame:
    """The part of each period in each of ``years``, as days from 0; periods with a NULL end
    or start have none."""
    closed = periods.filter((F.col("start_date") <= F.lit(dt.date(max(years), 12, 31)))
                            & (F.col("end_date") >= F.lit(dt.date(min(years), 1, 1))))

    def part(year: int) -> Column:
        first, last = F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))
        return F.struct(
            F.lit(year).alias("year"),
            F.datediff(F.greatest("start_date", first), first).alias("first_day"),
            F.datediff(F.least("end_date", last), first).alias("last_day"))
    return closed.select("person_id", "kind", F.inline(F.array(*[part(y) for y in years]))).filter(
        F.col("first_day") <= F.col("last_day"))


def _days(kind: str, word: int) -> Column:
    """The days of a period of ``kind`` as bits of one word."""
    low = F.greatest(F.col("first_day") - 64 * word, F.lit(0))
    high = F.least(F.col("last_day") - 64 * word, F.lit(63))
    every = F.lit(-1).cast("bigint")
    bits = F.call_function("shiftleft", every, low).bitwiseAND(
        F.call_function("shiftrightunsigned", every, F.lit(63) - high))
    return F.when((F.col("kind") == kind) & (low <= high), bits)


def outcome_indicators(dataset: DataFrame, payroll: DataFrame, benefits: DataFrame,
                       records: DataFrame, years: Sequence[int] = P.ANALYSIS_YEARS,
                       pensions: Sequence[str] = P.BENEFIT_TIER_CODES[1]) -> DataFrame:
    """Pay, months with pay, and days on a main benefit, in hospital and with a new injury
    claim, for each ``person_id`` and ``year`` of ``dataset``; 0 if nothing is recorded.

    Benefits with a code of ``pensions`` are left out.
    """
    support = benefits.filter((F.col("tier") == 1) & ~code("serv_code").isin(*pensions)).select(
        "person_id", F.lit("benefit").alias("kind"), "start_date", "end_date")
    stays = records.filter(F.col("source") == "hospital").select(
        "person_id", F.lit("hospital").alias("kind"), "start_date", "end_date")
    claims = records.filter(F.col("source") == "injury_claim").select(
        "person_id", F.lit("claim").alias("kind"), "start_date", F.col("start_date").alias("end_date"))
    periods = _within(support.unionByName(stays).unionByName(claims), years)

    first, last = F.lit(dt.date(min(years), 1, 1)), F.lit(dt.date(max(years), 12, 31))
    pay = monthly_pay(payroll.filter(F.col("period_date").between(first, last))).select(
        "person_id", F.year("month").alias("year"), "pay")
    words = {f"{kind}_{i}": F.bit_or(_days(kind, i)) for kind in PERIOD_KINDS for i in _WORDS}
    found = periods.unionByName(pay, allowMissingColumns=True).groupBy("person_id", "year").agg(
        F.sum("pay").alias("total_pay"), F.count("pay").alias("months_paid"),
        *[bits.alias(name) for name, bits in words.items()])
    days = {kind: reduce(add, [F.bit_count(F.coalesce(f"{kind}_{i}", F.lit(0).cast("bigint")))
                               for i in _WORDS]) for kind in PERIOD_KINDS}
    return dataset.select("person_id", "year", "status").join(found, ["person_id", "year"], "left").select(
        "person_id", "year", "status",
        F.coalesce("total_pay", F.lit(0)).cast("decimal(28,2)").alias("total_pay"),
        F.coalesce("months_paid", F.lit(0)).cast("int").alias("months_paid"),
        *[F.coalesce(days[kind], F.lit(0)).cast("int").alias(f"{kind}_days") for kind in PERIOD_KINDS])
