"""Qualification awards, highest-level histories and person-quarter panels.

Awards come from censuses (highest qualification), school and tertiary results,
school leavers and industry-training counters, all on one schema
``(person_id, provider_code, event_date, qualification_level, source)``. From them
we derive the highest level held over time, per quarter, and as level bands written
onto a panel.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit import presets as P
from cohortkit.functions import OPEN_END, code, first_of_december, quarter_end

AWARD_COLUMNS = ("person_id", "provider_code", "event_date", "qualification_level", "source")
BAND_COLUMNS = tuple(P.LEVEL_BANDS)


def census_awards(survey: DataFrame, days: Mapping[str, dt.date] = P.CENSUS_AWARD_DAYS,
                  tags: Mapping[str, str] = P.CENSUS_AWARD_TAGS) -> DataFrame:
    """Census highest qualification as an award dated census day.

    Codes '01'-'10' are levels 1-10 and '11' (overseas) is level -1; other codes and
    NULL give no award.
    """
    collections = list(days)
    qual = code("highest_qual_code")
    local = [f"{n:02d}" for n in range(1, 11)]
    level = (F.when(qual.isin(local), qual.cast("int"))
              .when(qual == "11", F.lit(P.OVERSEAS_LEVEL)))
    date = None
    tag = None
    for coll in collections:
        cond = F.col("collection") == coll
        date = F.when(cond, F.lit(days[coll])) if date is None else date.when(cond, F.lit(days[coll]))
        tag = F.when(cond, F.lit(tags[coll])) if tag is None else tag.when(cond, F.lit(tags[coll]))
    return (survey.filter(F.col("collection").isin(collections) & qual.isin(local + ["11"]))
                  .select("person_id", F.lit(None).cast("int").alias("provider_code"),
                          date.alias("event_date"), level.alias("qualification_level"),
                          tag.alias("source")))


# ---- education records: every kind of award from one scan -------------------------

def _award(level: Column, date: Column, tag: Column, keep: Column) -> Column:
    return F.struct(F.coalesce(keep, F.lit(False)).alias("keep"),
                    F.col("provider_code").cast("int").alias("provider_code"),
                    date.alias("event_date"), level.cast("int").alias("qualification_level"),
                    tag.alias("source"))


def _yearly_candidates() -> list[Column]:
    src = F.col("source")
    keep = src.isin("secondary", "tertiary") & F.col("level_code").between(1, 10)
    tag = F.when(src == "secondary", F.lit("second")).otherwise(F.lit("tertiary"))
    return [_award(F.col("level_code"), first_of_december(F.col("year_nbr")), tag, keep)]


def _leaver_level() -> Column:
    attain = F.col("highest_attain_code")
    expr = None
    for level, codes in P.LEAVER_LEVEL_CODES.items():
        cond = attain.isin(list(codes))
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr


def _leaver_candidates() -> list[Column]:
    low, high = P.LEAVER_YEAR_LEVELS
    level = _leaver_level()
    keep = ((F.col("source") == "leavers") & (F.col("eligibility_code") == P.LEAVER_ELIGIBILITY)
            & F.col("leaving_yr_lvl").between(low, high) & level.isNotNull())
    return [_award(level, first_of_december(F.col("year_nbr")), F.lit("leavers"), keep)]


def _counter_candidates(levels: Sequence[int] = range(1, 9)) -> list[Column]:
    base = (F.col("source") == "industry") & F.col("end_date").isNotNull()
    return [_award(F.lit(j), F.col("end_date"), F.lit("industry"),
                   base & (F.col(f"level{j}_awarded") > 0)) for j in levels]


def _education_awards(edu: DataFrame, candidates: list[Column], sources: Sequence[str]) -> DataFrame:
    rows = edu.filter(F.col("source").isin(list(sources)))
    kept = F.filter(F.array(*candidates), lambda a: a["keep"])
    return (rows.select("person_id", F.inline(kept))
                .select(*AWARD_COLUMNS))


def yearly_awards(edu: DataFrame) -> DataFrame:
    """School and tertiary levels 1-10, dated 1 December of their year."""
    return _education_awards(edu, _yearly_candidates(), ["secondary", "tertiary"])


def leaver_awards(edu: DataFrame) -> DataFrame:
    """Domestic school leavers' highest attainment mapped to levels 1-4."""
    return _education_awards(edu, _leaver_candidates(), ["leavers"])


def counter_awards(edu: DataFrame) -> DataFrame:
    """One award per industry-training level with a positive counter, dated at the end."""
    return _education_awards(edu, _counter_candidates(), ["industry"])


def education_awards(edu: DataFrame) -> DataFrame:
    """All education-record awards (yearly, leaver, counter) from one scan."""
    return _education_awards(edu, _yearly_candidates() + _leaver_candidates()
                             + _counter_candidates(),
                             ["secondary", "tertiary", "leavers", "industry"])


def award_history(survey: DataFrame, edu: DataFrame) -> DataFrame:
    """Every award from censuses and education records; repeats kept."""
    return census_awards(survey).unionByName(education_awards(edu))


# ---- highest level over time --------------------------------------------------------

def _dated_awards(awards: DataFrame) -> DataFrame:
    return awards.filter(F.col("event_date").isNotNull()
                         & F.col("qualification_level").isNotNull())


def highest_level_spells(awards: DataFrame) -> DataFrame:
    """Highest level held so far, as spells starting when a higher level is first reached.

    Let ``reached(t)`` be the first date with an award of level ``t`` or more. Level
    ``t`` starts a spell exactly when ``reached(t)`` is earlier than ``reached(t + 1)``
    (or no award reaches ``t + 1``): on that date some award reaches ``t`` and none goes
    higher, and nothing earlier reached ``t``. Every award votes for each threshold from
    -1 (the overseas level, the lowest) up to its level, so each person's thresholds are
    consecutive integers. The first dates are one hash aggregation; the two windows that
    follow see at most one row per level and person, however many awards a person has,
    and share one partitioning by person.
    """
    votes = _dated_awards(awards).select(
        "person_id", "event_date",
        F.explode(F.sequence(F.least(F.col("qualification_level"), F.lit(P.OVERSEAS_LEVEL)),
                             F.col("qualification_level"))).alias("qualification_level"))
    reached = votes.groupBy("person_id", "qualification_level").agg(
        F.min("event_date").alias("startdate"))
    by_level = Window.partitionBy("person_id").orderBy("qualification_level")
    higher = F.lead("startdate", 1).over(by_level)
    records = (reached.withColumn("_higher", higher)
               .filter(F.col("_higher").isNull() | (F.col("_higher") > F.col("startdate"))))
    by_date = Window.partitionBy("person_id").orderBy("startdate")
    nxt = F.lead("startdate", 1).over(by_date)
    return records.select("person_id", "qualification_level", "startdate",
                          F.when(nxt.isNull(), F.lit(OPEN_END))
                          .otherwise(F.date_sub(nxt, 1)).alias("finishdate"))


def quarterly_highest(awards: DataFrame,
                      quarters: Sequence[dt.date] = P.PANEL_QUARTERS) -> DataFrame:
    """Highest level held at each quarter's end, with the provider of the award that
    first reached it (earliest date, then lowest non-NULL provider).

    Each award counts towards every listed quarter ending on or after its date, so the
    expansion is bounded by the number of quarters, and one hash aggregation keyed on a
    packed rank picks the winner per person and quarter.
    """
    qs = F.array(*[F.lit(q) for q in quarters])
    counted = _dated_awards(awards).select(
        "person_id", "qualification_level", "provider_code", _award_rank().alias("rank"),
        F.explode(F.filter(qs, lambda q: quarter_end(q) >= F.col("event_date"))).alias("quarter"))
    return counted.groupBy("person_id", "quarter").agg(
        F.min_by("qualification_level", "rank").cast("int").alias("qualification_level"),
        F.min_by("provider_code", "rank").alias("provider_code"))


# Levels lie in [LEVEL_FLOOR, LEVEL_CEILING]; qualification levels are 1 to 10 and -1.
LEVEL_FLOOR, LEVEL_CEILING = -10, 20
_DAY_SPAN = 10 ** 7          # day numbers of dates up to 9999-12-31 stay below this
_PROVIDER_SPAN = 2 ** 33     # every int provider, plus one slot for NULL above them


def _award_rank() -> Column:
    """A long ordering awards as the quarter tie-break needs: highest level first, then
    earliest date, then lowest provider, a NULL provider last.

    The three fields occupy separate digit ranges of one long (at most about 2.7e18),
    so the winner is a plain minimum and the aggregation stays on fixed-width values.
    """
    level = (F.lit(LEVEL_CEILING) - F.col("qualification_level")).cast("long")
    day = F.unix_date(F.col("event_date")).cast("long")
    provider = F.when(F.col("provider_code").isNull(), F.lit(2 ** 32)).otherwise(
        F.col("provider_code").cast("long") + F.lit(2 ** 31))
    return (level * F.lit(_DAY_SPAN) + day) * F.lit(_PROVIDER_SPAN) + provider


def level_bands(quarterly: DataFrame,
                bands: Mapping[str, tuple[int, int]] = P.LEVEL_BANDS) -> DataFrame:
    """0/1 indicators of the level bands; level -1 fits none."""
    level = F.col("qualification_level")
    return quarterly.select("person_id", "quarter", *[
        F.when(level.between(lo, hi), F.lit(1)).otherwise(F.lit(0)).cast("smallint").alias(name)
        for name, (lo, hi) in bands.items()])


def provider_entities(quarterly: DataFrame) -> DataFrame:
    """Distinct person, provider and quarter; a NULL provider is a value of its own."""
    return (quarterly.select("person_id", F.col("provider_code").alias("entity_1"), "quarter")
                     .dropDuplicates(["person_id", "quarter", "entity_1"]))


def quarter_panel(people: DataFrame, quarters: Sequence[dt.date] = P.PANEL_QUARTERS) -> DataFrame:
    """Every person by every quarter (quarter is its first day), generated per row."""
    return people.select("person_id",
                         F.explode(F.array(*[F.lit(q) for q in quarters])).alias("quarter"))


class DuplicateKeys(ValueError):
    """An update table has more than one row for some key."""


def assert_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Fail if any key combination occurs twice (one aggregation, nothing collected)."""
    dupes = df.groupBy(*keys).count().filter(F.col("count") > 1)
    if dupes.limit(1).count():
        raise DuplicateKeys(f"update rows are not unique on {list(keys)}")


def refresh_columns(panel: DataFrame, updates: DataFrame, keys: Sequence[str],
                    columns: Sequence[str]) -> DataFrame:
    """Replace ``columns`` on ``panel`` with the values of the matching update row.

    Columns the panel lacks are added at the end.
    Unmatched panel rows get NULL; no row is added or removed, provided ``updates`` is
    unique on ``keys`` (check with :func:`assert_unique`). Applying it twice gives
    the same result.
    """
    kept = panel.drop(*columns)
    fresh = updates.select(*keys, *columns)
    out = list(panel.columns) + [c for c in columns if c not in panel.columns]
    return kept.join(fresh, list(keys), "left").select(*out)
