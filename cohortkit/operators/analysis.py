"""The dataset analysts work from, and comparisons of groups within it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit import presets as P

ETHNICITY_COLUMNS = tuple(f"eth_grp{i}" for i in range(1, 7))
LEVEL_COLUMNS = {**{m: m for m in P.MEASURES}, "any_disability": "any"}
OUTCOMES = tuple(LEVEL_COLUMNS) + ("qualification_level",)


def _at_year_end(spells: DataFrame, years: Sequence[int],
                 values: Mapping[str, Column]) -> DataFrame:
    """One row per person with ``<name>_<year>``: each value held on 31 December.

    A spell with a NULL date holds on no day.
    """
    def holds(year: int) -> Column:
        return F.lit(dt.date(year, 12, 31)).between(F.col("startdate"), F.col("finishdate"))
    # The filter drops closed and later spells before they are shuffled.
    current = spells.filter((F.col("finishdate") >= F.lit(dt.date(min(years), 12, 31)))
                            & (F.col("startdate") <= F.lit(dt.date(max(years), 12, 31))))
    return current.groupBy("person_id").agg(*[
        F.max(F.when(holds(y), value)).alias(f"{name}_{y}")
        for y in years for name, value in values.items()])


def analysis_dataset(people: DataFrame, residence: DataFrame, cohort: DataFrame,
                     disability: DataFrame, attainment: DataFrame,
                     years: Sequence[int] = P.ANALYSIS_YEARS) -> DataFrame:
    """One row per person and year in which they were resident.

    ``cohort`` needs ``status_<year>`` and ``status_1_year_<year>`` for each year;
    ``disability`` and ``attainment`` are dated spells with at most one level per person,
    measure and day. Each input is reduced to one row per person first, so all joins share
    one partitioning by person, and the years are unfolded last. Missing data leaves NULLs
    and never drops a resident.
    """
    resident = residence.groupBy("person_id").agg(*[
        F.max((F.col("start_date") <= F.lit(dt.date(y, 12, 31)))
              & (F.col("end_date") >= F.lit(dt.date(y, 1, 1)))).alias(f"resident_{y}")
        for y in years])
    levels = _at_year_end(disability, years, {
        name: F.when(F.col("func_disability_type") == kind, F.col("func_disability_ind"))
        for name, kind in LEVEL_COLUMNS.items()})
    quals = _at_year_end(attainment, years,
                         {"qualification_level": F.col("qualification_level")})
    status = cohort.select("person_id", *[c for y in years
                                          for c in (f"status_{y}", f"status_1_year_{y}")])
    wide = (people.join(resident, "person_id").join(status, "person_id", "left")
            .join(levels, "person_id", "left").join(quals, "person_id", "left"))

    def row(year: int) -> Column:
        return F.struct(
            F.lit(year).alias("year"), F.col(f"resident_{year}").alias("_resident"),
            F.col(f"status_{year}").alias("status"),
            F.col(f"status_1_year_{year}").alias("status_1_year"),
            (F.lit(year) - F.col("birth_year")).alias("age"),
            *[F.col(f"{name}_{year}").cast("int").alias(name) for name in OUTCOMES])
    rows = wide.select("person_id", "sex_code", *ETHNICITY_COLUMNS,
                       F.inline(F.array(*[row(y) for y in years])))
    return rows.filter("_resident").select(
        "person_id", "year", "status", "status_1_year", "age", "sex_code", *ETHNICITY_COLUMNS,
        *OUTCOMES)


def _known_levels(dataset: DataFrame, outcomes: Sequence[str], *keys: str | Column) -> DataFrame:
    """One row per known ``outcome`` with its ``level``."""
    levels = [F.struct(F.lit(o).alias("outcome"), F.col(o).alias("level")) for o in outcomes]
    return dataset.select(*keys, F.inline(F.array(*levels))).filter(F.col("level").isNotNull())


def group_comparison(dataset: DataFrame, outcomes: Sequence[str] = OUTCOMES,
                     older_from: int = P.OLDER_FROM) -> DataFrame:
    """How each outcome's levels are distributed in each year, status and age group.

    Shares are of the people whose outcome is known. People of unknown age are left out;
    people outside the cohort (NULL status) are a group of their own.
    """
    age_group = F.when(F.col("age") < older_from, f"under {older_from}").otherwise(f"{older_from}+")
    known = _known_levels(dataset.filter(F.col("age").isNotNull()), outcomes, "year", "status",
                          age_group.alias("age_group"))
    group = ["year", "status", "age_group", "outcome"]
    counts = known.groupBy(*group, "level").agg(F.count("*").alias("n_people"))
    return counts.withColumn(
        "share", F.col("n_people") / F.sum("n_people").over(Window.partitionBy(*group)))


def adjusted_comparison(dataset: DataFrame, outcomes: Sequence[str] = OUTCOMES) -> DataFrame:
    """Former members per level of each outcome, and how many there would be if each had the
    levels of their peers: people outside the cohort of the same year, age and sex.

    Members without a known outcome or without peers are left out. People are counted per
    year, age, sex and level first, so everything after that is small at any size.
    """
    group = ["year", "age", "sex_code", "outcome"]
    known = _known_levels(
        dataset.filter(F.col("age").isNotNull() & F.col("sex_code").isNotNull()
                       & (F.col("status").isNull() | (F.col("status") == 1))),
        outcomes, "year", "age", "sex_code", "status")
    cells = known.groupBy(*group, "level").agg(F.count("status").alias("members"),
                                               F.count_if(F.col("status").isNull()).alias("peers"))
    all_levels = Window.partitionBy(*group)
    shared = cells.select("*", F.sum("members").over(all_levels).alias("all_members"),
                          F.sum("peers").over(all_levels).alias("all_peers")).filter(
                              (F.col("all_members") > 0) & (F.col("all_peers") > 0))
    return shared.groupBy("year", "outcome", "level").agg(
        F.sum("members").alias("n_people"),
        F.sum(F.col("all_members") * F.col("peers") / F.col("all_peers")).alias("n_expected"))
