"""Disability assessments harmonised to six 0/1/2 functional measures, then to spells.

Census, survey and care-assessment answers are recoded to a common scale
(0 no difficulty, 1 some, 2 a lot or cannot), collapsed to one observation per
person, source and date, scored, reshaped to one row per measure and turned into
dated validity intervals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit import presets as P
from cohortkit.functions import OPEN_END, band_recode, code, recode, schema_of, text_key

MEASURE_COLUMNS = tuple(f"dv_{m}" for m in P.MEASURES)
_OBSERVATION_DDL = ("person_id bigint, record_source string, event_date date, "
                    + ", ".join(f"{c} int" for c in MEASURE_COLUMNS))
OBSERVATION_SCHEMA = schema_of(_OBSERVATION_DDL)
SCORED_SCHEMA = schema_of(
    _OBSERVATION_DDL + ", overall_dv_indication int, any_functional_disability int")
SPELL_COLUMNS = ("person_id", "record_source", "func_disability_type", "func_disability_ind",
                 "startdate", "finishdate")
# Survey answer column for each measure.
SURVEY_ITEMS = {"dv_hearing": "dffcl_hearing", "dv_seeing": "dffcl_seeing",
                "dv_walking": "dffcl_walking", "dv_remembering": "dffcl_remembering",
                "dv_washing": "dffcl_washing", "dv_communication": "dffcl_communicating"}


def _observations(df: DataFrame, source: Column, date: Column,
                  measures: Mapping[str, Column]) -> DataFrame:
    return df.select(F.col("person_id"), source.alias("record_source"),
                     date.cast("date").alias("event_date"),
                     *[measures[c].cast("int").alias(c) for c in MEASURE_COLUMNS])


def _scaled(scale: Mapping[str, int]) -> dict[str, Column]:
    return {c: recode(code(item), scale) for c, item in SURVEY_ITEMS.items()}


def _census_rows(survey: DataFrame, excluded_ages: Sequence[str]) -> Column:
    age = code("age_code")
    return (F.col("collection") == "CEN2018") & age.isNotNull() & ~age.isin(list(excluded_ages))


def census_disability(survey: DataFrame, census_day: dt.date = P.CENSUS_DISABILITY_DAY,
                      excluded_ages: Sequence[str] = P.CENSUS_EXCLUDED_AGES) -> DataFrame:
    """2018 census difficulty answers on the 0/1/2 scale, young children excluded."""
    kept = survey.filter(_census_rows(survey, excluded_ages))
    return _observations(kept, F.lit("CEN2018"), F.lit(census_day),
                         _scaled(P.CENSUS_DIFFICULTY_SCALE))


def survey_disability(survey: DataFrame, collections: Sequence[str] = ("HLFS", "GSS")) -> DataFrame:
    """Labour force and social survey answers on the 0/1/2 scale, dated by the survey."""
    kept = survey.filter(F.col("collection").isin(list(collections)))
    return _observations(kept, F.col("collection"), F.col("ref_date"),
                         _scaled(P.SURVEY_DIFFICULTY_SCALE))


def survey_returns_disability(survey: DataFrame,
                              census_day: dt.date = P.CENSUS_DISABILITY_DAY,
                              excluded_ages: Sequence[str] = P.CENSUS_EXCLUDED_AGES) -> DataFrame:
    """Census and survey recodes from one scan of the survey returns.

    Equal to the union of :func:`census_disability` and :func:`survey_disability`.
    """
    is_census = F.col("collection") == "CEN2018"
    # The plain filter reaches the scan; the census rule's trimmed codes can't.
    wanted = survey.filter(F.col("collection").isin("CEN2018", "HLFS", "GSS"))
    kept = wanted.filter(_census_rows(survey, excluded_ages)
                         | F.col("collection").isin("HLFS", "GSS"))
    census, other = _scaled(P.CENSUS_DIFFICULTY_SCALE), _scaled(P.SURVEY_DIFFICULTY_SCALE)
    measures = {c: F.when(is_census, census[c]).otherwise(other[c]) for c in MEASURE_COLUMNS}
    return _observations(kept, F.col("collection"),
                         F.when(is_census, F.lit(census_day)).otherwise(F.col("ref_date")),
                         measures)


def _levels_from_items(items: Sequence[str], severe: tuple[int, int]) -> Column:
    """2 if any item is in the severe range, else 1 if any is 1, else 0 if any is 0."""
    cols = [F.col(i) for i in items]
    any_severe = F.greatest(*[c.between(*severe) for c in cols]) if len(cols) > 1 \
        else cols[0].between(*severe)
    any_one = F.greatest(*[c == 1 for c in cols]) if len(cols) > 1 else cols[0] == 1
    any_zero = F.greatest(*[c == 0 for c in cols]) if len(cols) > 1 else cols[0] == 0
    return (F.when(any_severe, F.lit(2)).when(any_one, F.lit(1)).when(any_zero, F.lit(0)))


MEMORY_INDICATORS = ("short_term_mem_ind", "procedural_mem_ind", "situational_mem_ind",
                     "long_term_mem_ind", "res_hist_intellect_ind")


def care_disability(care: DataFrame,
                    excluded_type: str = P.EXCLUDED_ASSESSMENT_TYPE) -> DataFrame:
    """Care assessment items on the 0/1/2 scale; several items combine into one measure.

    Assessments with no type, or of the excluded type (ignoring case and trailing
    blanks), are dropped.
    """
    kept = care.filter(F.col("assessment_type").isNotNull()
                       & (text_key("assessment_type") != F.lit(excluded_type.upper())))
    distracted = F.col("easily_distracted_code")
    indicators = [F.col(c) for c in MEMORY_INDICATORS]
    remembering = (F.when(F.greatest(*[c == 1 for c in indicators], distracted == 2), F.lit(2))
                   .when(distracted == 1, F.lit(1))
                   .when(F.greatest(*[c == 0 for c in indicators], distracted == 0), F.lit(0)))
    measures = {
        "dv_hearing": band_recode(F.col("hearing_code"), [(2, 4, 2), (1, 1, 1), (0, 0, 0)]),
        "dv_seeing": band_recode(F.col("vision_light_code"), [(2, 4, 2), (1, 1, 1), (0, 0, 0)]),
        "dv_walking": _levels_from_items(
            ["adl_walking_code", "stairs_perform_code", "stairs_capacity_code"], (2, 6)),
        "dv_remembering": remembering,
        "dv_washing": band_recode(F.col("adl_bathing_code"), [(2, 6, 2), (1, 1, 1), (0, 0, 0)]),
        "dv_communication": band_recode(F.col("scale_comm_code"),
                                        [(3, 8, 2), (1, 2, 1), (0, 0, 0)]),
    }
    return _observations(kept, F.lit("IRAI"), F.col("assessment_date"), measures)


def support_need_measures(needs: DataFrame, assessments: DataFrame,
                          date_pattern: str = "ddMMMyy",
                          codes: Mapping[str, Sequence[int]] = P.SUPPORT_NEED_CODES,
                          keys: Sequence[str] = ("person_id", "assessment_id", "client_id")
                          ) -> DataFrame:
    """Support needs coded into measures: a listed need code sets its measure to 2 and
    leaves the others NULL; each need is dated by its assessment.

    ``needs`` has ``keys`` and an integer ``code``; ``assessments`` has ``keys`` and
    ``completed_text``, whose first seven characters hold the completion date in
    ``date_pattern``. Two-digit years from 70 on are in the last century. Unparseable dates
    give NULL instead of failing the job.
    """
    parsed = F.try_to_date(F.substring("completed_text", 1, 7), date_pattern)
    parsed = F.when(F.year(parsed) >= 2070, F.add_months(parsed, -1200)).otherwise(parsed)
    dated = assessments.select(*keys, parsed.alias("event_date")).distinct()
    joined = needs.join(dated, list(keys), "inner")
    code_col = F.col("code")
    measures = {c: F.when(code_col.isin(list(codes.get(c, ()))), F.lit(2))
                for c in MEASURE_COLUMNS}
    return _observations(joined, F.lit("SOCRATES"), F.col("event_date"), measures)


def collapse_observations(obs: DataFrame) -> DataFrame:
    """One row per person, source and date; each measure the highest recorded that day.

    A NULL date is a group of its own. Rows per person after this step are bounded by
    the number of distinct (source, date) pairs, whatever the input volume.
    """
    return (obs.groupBy("person_id", "record_source", "event_date")
               .agg(*[F.max(c).alias(c) for c in MEASURE_COLUMNS]))


def overall_severity(obs: DataFrame) -> DataFrame:
    """Drop observations with no measure; add the overall level and the any-severe flag."""
    measures = [F.col(c) for c in MEASURE_COLUMNS]
    return (obs.filter(F.coalesce(*measures).isNotNull())
               .withColumn("overall_dv_indication", F.greatest(*measures))
               .withColumn("any_functional_disability",
                           F.when(F.greatest(*[m == 2 for m in measures]), F.lit(1))
                           .otherwise(F.lit(0))))


def latest_observation(scored: DataFrame) -> DataFrame:
    """Each person's newest observation; a NULL date counts as oldest and the source
    name breaks ties in ascending order.

    Written as one aggregation with a composite minimum, so a person with very many
    observations is reduced map-side instead of in one window task.
    """
    cols = [c for c in scored.columns if c != "person_id"]
    order_key = F.struct(
        F.col("event_date").isNull().alias("no_date"),
        (-F.unix_date(F.col("event_date"))).alias("newest_first"),
        F.col("record_source").alias("source"),
        *[F.col(c).alias(f"v_{c}") for c in cols])
    best = scored.groupBy("person_id").agg(F.min(order_key).alias("best"))
    return best.select("person_id", *[F.col(f"best.v_{c}").alias(c) for c in cols])


def measures_to_long(scored: DataFrame,
                     measures: Sequence[str] = P.MEASURES) -> DataFrame:
    """One row per non-NULL measure, the any-severe flag included as measure 'any'."""
    pairs = [F.struct(F.lit(m).alias("func_disability_type"),
                      F.col(f"dv_{m}").alias("func_disability_ind")) for m in measures]
    pairs.append(F.struct(F.lit("any").alias("func_disability_type"),
                          F.col("any_functional_disability").alias("func_disability_ind")))
    return (scored.select("person_id", "record_source", "event_date",
                          F.inline(F.array(*pairs)))
                  .filter(F.col("func_disability_ind").isNotNull()))


def _spell_window() -> Window:
    return (Window.partitionBy("person_id", "func_disability_type")
                  .orderBy(F.col("event_date").asc_nulls_first(),
                           F.col("func_disability_ind").asc(), F.col("record_source").asc()))


def _close_spells(rows: DataFrame) -> DataFrame:
    w = _spell_window()
    is_last = F.lead(F.lit(1), 1).over(w).isNull()
    finish = F.when(is_last, F.lit(OPEN_END)).otherwise(
        F.date_sub(F.lead("event_date", 1).over(w), 1))
    return rows.select("person_id", "record_source", "func_disability_type",
                       "func_disability_ind", F.col("event_date").alias("startdate"),
                       finish.alias("finishdate"))


def observation_spells(long: DataFrame) -> DataFrame:
    """Each value lasts until the day before the measure is next observed, from any
    source; the last stays open until 9999-12-31.

    Rows of one (person, measure) are ordered by date (NULL first), then level, then
    source, so on a shared date the highest level survives. A next row on the same
    date gives an empty spell ending the day before it starts; it is kept.
    """
    return _close_spells(long)


def non_empty(spells: DataFrame) -> DataFrame:
    """Spells without those that end before they start; a spell with a NULL date stays."""
    return spells.filter(F.coalesce(F.col("finishdate") >= F.col("startdate"), F.lit(True)))


def condensed_spells(long: DataFrame) -> DataFrame:
    """Spells that start only when the level or the source changes."""
    w = _spell_window()
    prev_ind = F.lag("func_disability_ind", 1).over(w)
    prev_src = F.lag("record_source", 1).over(w)
    first = F.lag(F.lit(1), 1).over(w).isNull()
    changed = first | (prev_ind != F.col("func_disability_ind")) | (prev_src != F.col("record_source"))
    kept = long.withColumn("_keep", changed).filter("_keep").drop("_keep")
    return _close_spells(kept)


def measure_spells(spells: DataFrame, measure: str) -> DataFrame:
    """The spells of one measure."""
    return spells.filter(F.col("func_disability_type") == F.lit(measure))


def observations(survey: DataFrame, care: DataFrame) -> DataFrame:
    """All sources recoded and collapsed to one observation per person, source and date."""
    return collapse_observations(survey_returns_disability(survey).unionByName(care_disability(care)))
