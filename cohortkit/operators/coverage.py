"""How well the cohort captures a known roster, as a long table of person counts.

Linked roster persons are flagged as resident in the report year, found or not by
the cohort, and labelled by which evidence families found them; the report counts
distinct persons per (residence, dimension, value).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit import presets as P

REPORT_COLUMNS = ("res_pop_2021", "col1", "val1", "n")
Counter = Callable[[Column], Column]


def exact_count(person: Column) -> Column:
    return F.count_distinct(person)


def approximate_count(person: Column) -> Column:
    """HyperLogLog sketch estimate: practically exact for small groups, within about 1% for
    large ones."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(person, F.lit(14))).cast("double")


def resident_flag(links: DataFrame, spells: DataFrame, people: DataFrame,
                  year: int = P.REPORT_YEAR, flag_name: str = "res_pop_2021") -> DataFrame:
    """One row per link: 1 if any residence spell overlaps ``year`` (spells with a NULL
    start or end never qualify), and the person's spine flag."""
    lo, hi = dt.date(year, 1, 1), dt.date(year, 12, 31)
    residents = (spells.filter((F.col("start_date") <= F.lit(hi)) & (F.col("end_date") >= F.lit(lo)))
                 .select("person_id").distinct().withColumn("_res", F.lit(1)))
    spine = people.select("person_id", "spine_ind")
    return (links.select("person_id").join(residents, "person_id", "left")
                 .join(spine, "person_id", "left")
                 .select("person_id", F.coalesce(F.col("_res"), F.lit(0)).alias(flag_name),
                         "spine_ind"))


def cohort_capture(resident: DataFrame, cohort: DataFrame) -> DataFrame:
    """Whether each linked person is in the cohort, and their status a year after
    leaving; both 0 for people outside it."""
    found = cohort.select("person_id", F.col("status_1_year_2021").alias("_status"),
                          F.lit(1).alias("_found"))
    return (resident.join(found, "person_id", "left")
            .select(*resident.columns, F.coalesce(F.col("_found"), F.lit(0)).alias("identified"),
                    F.coalesce(F.col("_status"), F.lit(0)).alias("status_1_year_2021")))


PAIR_LABELS = (("occupation", "industry", "Occupation and industry"),
               ("occupation", "pensions", "Occupation and Pensions"),
               ("occupation", "employees", "Occupation and employees"),
               ("industry", "pensions", "Industry and pensions"),
               ("industry", "employees", "Industry and employee"),
               ("employees", "pensions", "Employee and pensions"))
SINGLE_LABELS = (("occupation", "Only occupation"), ("industry", "Only industry"),
                 ("pensions", "Only pensions"), ("employees", "Only employees"))
FAMILY_COLUMNS = {"occupation": ("occ_any",), "industry": ("ind_cen13", "ind_cen18", "ind_hlfs"),
                  "pensions": ("msd_anypayment",),
                  "employees": ("ir_prevemployee", "ir_currentemployee")}


def source_overlap(cohort: DataFrame, mode: str = "present") -> DataFrame:
    """Label each cohort person by the evidence families that found them.

    With ``mode='present'`` a family counts when any of its columns is non-NULL (so a
    0 flag is evidence); with ``mode='positive'`` one of them must equal 1.
    """
    if mode not in ("present", "positive"):
        raise ValueError("mode must be 'present' or 'positive'")

    def has(family: str) -> Column:
        cols = [F.col(c) for c in FAMILY_COLUMNS[family]]
        tests = [c.isNotNull() if mode == "present" else F.coalesce(c == 1, F.lit(False))
                 for c in cols]
        out = tests[0]
        for t in tests[1:]:
            out = out | t
        return out

    fam = {f: has(f) for f in FAMILY_COLUMNS}
    n = sum((F.when(c, F.lit(1)).otherwise(F.lit(0)) for c in fam.values()), F.lit(0))
    label = F.when(n >= 3, F.lit("Three or more sources"))
    for a, b, text in PAIR_LABELS:
        label = label.when(fam[a] & fam[b], F.lit(text))
    for a, text in SINGLE_LABELS:
        label = label.when(fam[a], F.lit(text))
    return cohort.select("person_id", label.otherwise(F.lit("Not found")).alias("sources"))


def population_funnel(capture: DataFrame, count: Counter = exact_count) -> DataFrame:
    res = F.col("res_pop_2021")
    val = (F.when(res == 1, F.lit("In population"))
            .when((res == 0) & (F.col("spine_ind") == 0), F.lit("Not on spine"))
            .otherwise(F.lit("Not in population")))
    return (capture.groupBy("res_pop_2021", F.lit("population definition").alias("col1"),
                            val.alias("val1"))
                   .agg(count(F.col("person_id")).alias("n")))


def capture_crosstab(capture: DataFrame, count: Counter = exact_count) -> DataFrame:
    val = F.concat_ws("-", F.col("identified").cast("string"),
                      F.col("status_1_year_2021").cast("string"))
    return (capture.groupBy("res_pop_2021",
                            F.lit("identified and status_1_year_2021").alias("col1"),
                            val.alias("val1"))
                   .agg(count(F.col("person_id")).alias("n")))


def age_label(birth_year: Column, year: int, cap: int = P.AGE_CAP) -> Column:
    """Single-year age in ``year`` as text, top-coded at ``cap``; NULL birth year gives NULL."""
    age = F.lit(year) - birth_year
    return F.when(age >= cap, F.lit(f"{cap}+")).otherwise(age.cast("string"))


def demographic_profile(capture: DataFrame, overlap: DataFrame, people: DataFrame,
                        year: int = P.REPORT_YEAR,
                        ethnicities: Sequence[str] = P.ETHNICITY_LABELS) -> DataFrame:
    """Distinct resident persons by source label, age, sex and each ethnicity flag.

    Residents are reduced to distinct persons first and the person-level inputs are
    unique per person, so each person lands once per dimension: all ten dimensions
    come from one ``inline``, and a plain count of rows is the count of persons.
    """
    residents = capture.filter(F.col("res_pop_2021") == 1).select("person_id").distinct()
    wide = (residents.join(overlap.select("person_id", "sources"), "person_id", "left")
                     .join(people.select("person_id", "birth_year", "sex_code",
                                         *[f"eth_grp{i}" for i in range(1, 7)]),
                           "person_id", "left"))
    dims = [("Source", F.col("sources")), ("Age", age_label(F.col("birth_year"), year)),
            ("Sex", F.col("sex_code"))]
    dims += [(name, F.col(f"eth_grp{i}").cast("string"))
             for i, name in enumerate(ethnicities, start=1)]
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("col1"), value.alias("val1")) for name, value in dims])))
    return (long.groupBy(F.lit(1).alias("res_pop_2021"), "col1", "val1")
                .agg(F.count("*").alias("n")))


def branch_capture(accepted: DataFrame, cohort: DataFrame) -> DataFrame:
    """Linked roster persons and those the cohort found, per service branch.

    ``accepted`` holds accepted roster links with ``person_id`` and ``branch``; the
    branch is compared upper-cased with surrounding blanks removed, so spellings that
    differ only in case or blanks share a row (a NULL branch is a row of its own).
    """
    found = cohort.select("person_id", F.lit(1).alias("_found"))
    rows = (accepted.select("person_id", F.upper(F.trim(F.col("branch"))).alias("branch"))
                    .join(found, "person_id", "left"))
    return rows.groupBy("branch").agg(
        F.count_distinct("person_id").alias("n_linked"),
        F.count_distinct(F.when(F.col("_found") == 1, F.col("person_id"))).alias("n_identified"))


def source_contribution(members: DataFrame, linked: DataFrame,
                        signals: Sequence[str]) -> DataFrame:
    """What each signal column adds to the cohort, one row per signal.

    A signal finds the people whose column is 1. ``n_only`` counts those that no other
    signal finds; the ``n_roster`` columns count only people also in ``linked``. The
    cohort has one row per person, so everything is one pass of conditional counts, and
    a signal that finds nobody has zeros.
    """
    found = {s: F.coalesce(F.col(s) == 1, F.lit(False)) for s in signals}
    known = linked.select("person_id").distinct().withColumn("_linked", F.lit(True))
    people = (members.select("person_id", *[hit.alias(s) for s, hit in found.items()])
              .join(known, "person_id", "left")
              .withColumn("_alone", sum(F.col(s).cast("int") for s in signals) == 1))
    counts = {"n_people": F.lit(True), "n_only": F.col("_alone"), "n_roster": F.col("_linked"),
              "n_roster_only": F.col("_alone") & F.col("_linked")}
    totals = people.agg(*[F.count_if(F.col(s) & kept).alias(f"{s}_{name}")
                          for s in signals for name, kept in counts.items()])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("signal"), *[F.col(f"{s}_{name}").alias(name) for name in counts])
        for s in signals])))


def coverage_report(capture: DataFrame, overlap: DataFrame, people: DataFrame,
                    year: int = P.REPORT_YEAR, count: Counter = exact_count) -> DataFrame:
    """The long report: population funnel and capture cross-tab over all linked persons,
    demographic profile over residents; identical rows appear once."""
    parts = [population_funnel(capture, count), capture_crosstab(capture, count),
             demographic_profile(capture, overlap, people, year)]
    out = parts[0].select(*REPORT_COLUMNS)
    for part in parts[1:]:
        out = out.unionByName(part.select(*REPORT_COLUMNS))
    return out.distinct()
