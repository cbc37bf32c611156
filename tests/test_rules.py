"""Small exact cases for the rules where plausible code gives wrong answers:
three-state flags, NULL handling, ties, open ends and era boundaries.

All rows are built here; ids and codes are made up.
"""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortkit.functions import schema_of
from cohortkit.operators import attainment as A
from cohortkit.operators import cohort as C
from cohortkit.operators import coverage as V
from cohortkit.operators import disability as D
from cohortkit.operators import evidence as E
from cohortkit.operators import linkage as K
from cohortkit.operators import payments as M
from cohortkit.sources import DECLARED

d = dt.date.fromisoformat


def frame(spark, name_or_ddl, rows):
    schema = DECLARED.get(name_or_ddl) or schema_of(name_or_ddl)
    full = [tuple(r) + (None,) * (len(schema.fields) - len(r)) for r in rows]
    return spark.createDataFrame(full, schema)


def survey(spark, rows):
    """rows: dicts of survey_returns columns."""
    names = [f.name for f in DECLARED["survey_returns"].fields]
    return frame(spark, "survey_returns", [tuple(r.get(n) for n in names) for r in rows])


def test_hlfs_six_digit_codes_apply_only_after_the_switch_date(spark):
    rows = [dict(person_id=1, collection="HLFS", ref_date=d("2016-04-01"),
                 occupation_code="441111", industry_code="X000000"),
            dict(person_id=1, collection="HLFS", ref_date=d("2016-06-30"),
                 occupation_code="441111 ", industry_code="X000000"),
            dict(person_id=2, collection="HLFS", ref_date=d("2005-03-31"),
                 occupation_code_old="011", industry_code_old="A000"),
            dict(person_id=3, collection="HLFS", ref_date=None, occupation_code="441111")]
    out = E.era_evidence(survey(spark, rows)).orderBy("person_id").collect()
    assert [(r.person_id, r.start_date) for r in out] == [(1, d("2016-06-30")),
                                                         (2, d("2005-03-31"))]
    assert out[0].occ_standard == "ANZSCO 2006 6-digit" and out[0].occ_code == "441111 "
    assert out[1].occ_standard == "NZSCO 1999 3-digit" and out[1].ind_standard == "ANZSIC 1996"
    assert (out[1].occ_service, out[1].ind_defence) == (1, 0)


def test_census_row_matching_on_industry_only_keeps_a_zero_occupation_flag(spark):
    rows = [dict(person_id=7, collection="CEN2013", ref_date=d("2013-03-05"),
                 occupation_code="999999", industry_code="O760000")]
    ev = E.coded_evidence(survey(spark, rows))
    benefits = M.benefit_ledger(frame(spark, "benefit_payments", []))
    payroll = frame(spark, "payroll_returns", [])
    row = C.cohort(ev, benefits, payroll).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.occ_cen13, r.ind_cen13, r.occ_any, r.occ_cen18) == (0, 1, 0, None)
    assert (r.msd_pension, r.ir_prevemployee, r.employee2019) == (None, None, None)
    # Never paid: left defence employment by every cutoff.
    assert (r.status_2019, r.status_1_year_2019, r.status_2021, r.status_1_year_2021) == (1, 1, 1, 1)
    present = V.source_overlap(C.cohort(ev, benefits, payroll)).first().sources
    positive = V.source_overlap(C.cohort(ev, benefits, payroll), "positive").first().sources
    assert (present, positive) == ("Occupation and industry", "Only industry")


def test_status_flags_from_the_last_payment(spark):
    pay = frame(spark, "payroll_returns",
                [(1, 4400000001, d("2018-12-31"), Decimal("100.00"), dt.datetime(2019, 1, 5))])
    ev = E.coded_evidence(survey(spark, []))
    benefits = M.benefit_ledger(frame(spark, "benefit_payments", []))
    r = C.cohort(ev, benefits, pay).first()
    assert (r.status_2019, r.status_1_year_2019, r.status_2021, r.status_1_year_2021) == (1, 0, 1, 1)
    assert (r.ir_prevemployee, r.ir_currentemployee, r.employee2019) == (1, 0, None)


def test_only_payments_above_five_dollars_count(spark):
    pay = frame(spark, "payroll_returns",
                [(1, 4400000001, d("2019-01-31"), Decimal("5.00"), dt.datetime(2019, 2, 1)),
                 (1, 4400000001, d("2019-02-28"), Decimal("5.01"), dt.datetime(2019, 3, 1)),
                 (1, 4400000001, d("2019-03-31"), None, dt.datetime(2019, 4, 1)),
                 (1, 123, d("2019-04-30"), Decimal("900.00"), dt.datetime(2019, 5, 1))])
    r = M.employment_span(pay).collect()
    assert [(x.first_payment, x.last_payment) for x in r] == [(d("2019-02-28"), d("2019-02-28"))]


def test_trailing_year_includes_both_ends(spark):
    months = [d("2020-04-30"), d("2020-05-31"), d("2020-06-30"), d("2020-07-31"), d("2020-08-31"),
              d("2020-09-30"), d("2020-10-31"), d("2020-11-30"), d("2020-12-31"), d("2021-01-31"),
              d("2021-02-28"), d("2021-03-31"), d("2021-04-30"), d("2021-05-31")]
    pay = frame(spark, "payroll_returns",
                [(1, 4400000001, m, Decimal("100.00"), dt.datetime(2021, 6, 1)) for m in months])
    r = M.trailing_earnings(pay).first()
    assert r.earnings_last12months == Decimal("1300.00")
    assert (r.ir_currentemployee, r.ir_prevemployee) == (1, 0)
    # The month exactly a year before the last payment is inside the window.
    without = frame(spark, "payroll_returns",
                    [(1, 4400000001, m, Decimal("100.00"), dt.datetime(2021, 6, 1))
                     for m in months if m != d("2020-05-31")])
    assert M.trailing_earnings(without).first().earnings_last12months == Decimal("1200.00")


def test_trailing_year_from_29_february_starts_28_february(spark):
    pay = frame(spark, "payroll_returns",
                [(1, 4400000001, d("2020-02-29"), Decimal("10.00"), dt.datetime(2020, 3, 1)),
                 (1, 4400000001, d("2019-02-28"), Decimal("20.00"), dt.datetime(2020, 3, 1)),
                 (1, 4400000001, d("2019-01-31"), Decimal("40.00"), dt.datetime(2020, 3, 1))])
    assert M.trailing_earnings(pay).first().earnings_last12months == Decimal("30.00")


def test_benefit_ledger_totals_and_lump_sum_length(spark):
    ben = frame(spark, "benefit_payments", [
        (1, 1, "181", d("2020-01-01"), d("2020-01-14"), 14, Decimal("50.00")),
        (1, 3, "271", None, None, None, None, d("2020-01-01"), d("2020-01-10"), Decimal("300.00")),
        (1, 2, "271", d("2019-05-01"), d("2019-06-01"), 31, Decimal("2.00")),
        (1, 3, "250", None, None, None, None, d("2020-02-10"), d("2020-02-01"), Decimal("1.00")),
        (1, 1, "202", d("2020-01-01"), d("2020-01-14"), 14, Decimal("50.00"))])
    rows = {(r.tier_payment, r.serv_code): r for r in M.benefit_ledger(ben).collect()}
    assert rows[(1, "181")].total_payment == Decimal("700.00")
    assert rows[(3, "271")].length == 9 and rows[(3, "250")].length == -9
    assert (1, "202") not in rows
    spans = {r.serv_code: r for r in M.benefit_spans(M.benefit_ledger(ben)).collect()}
    assert (spans["271"].earliest_receipt, spans["271"].latest_receipt) == (d("2019-05-01"),
                                                                          d("2020-01-10"))
    s = M.benefit_summary(M.benefit_ledger(ben)).first()
    assert (s.msd_pension, s.msd_supplementary, s.msd_lumpsum, s.msd_anypayment) == (1, 1, 1, 1)
    assert (s.first_t1, s.first_t3) == (d("2020-01-01"), d("2020-01-01"))


def test_registration_roles_dates_and_presence(spark):
    regs = frame(spark, "registrations", [
        (1, "birth", 2020, 2, None, 10, None, 11, "SOLDIER", 12, None),
        (2, "death", 2021, None, None, 20, "sailor", None, None, None, None),
        (3, "marriage", None, None, d("2019-05-04"), None, None, 31, "  ", 32, "Army cook  ")])
    out = {(r.registration_id, r.role): r for r in E.registration_roles(regs).collect()}
    assert set(out) == {(1, "party1"), (2, "subject"), (3, "party1"), (3, "party2")}
    assert (out[(1, "party1")].start_date, out[(1, "party1")].end_date) == (d("2020-02-01"),
                                                                         d("2020-02-29"))
    assert out[(2, "subject")].start_date is None
    assert out[(3, "party1")].occupation_text == "  "
    assert out[(3, "party2")].start_date == d("2019-05-04")


def test_text_match_ignores_case_and_trailing_blanks_only(spark):
    regs = frame(spark, "registrations", [
        (1, "marriage", None, None, d("2019-05-04"), None, None, 31, "army cook  ", 32, " ARMY COOK"),
        (2, "civil_union", None, None, d("2019-06-01"), None, None, 41, "Māori ranger", None, None)])
    lookup = frame(spark, "occupation_lookup", [("ARMY COOK", 1, 1), ("MĀORI RANGER", 1, None),
                                                 ("CLERK", 0, 0)])
    out = E.text_evidence(E.registration_roles(regs), lookup).collect()
    assert sorted((r.person_id, r.source, r.ex_service) for r in out) == [(31, "MAR", 1),
                                                                          (41, "CIV", None)]


def test_hospital_code_wins_over_text(spark):
    events = frame(spark, "person_id bigint, start_date date, end_date date, "
                          "occupation_code string, occupation_text string",
                   [(1, d("2020-01-01"), d("2020-01-03"), "5155", "unlisted"),
                    (2, d("2020-02-01"), d("2020-02-02"), "9999", "army cook"),
                    (3, d("2020-03-01"), d("2020-03-02"), "9999", "clerk")])
    lookup = frame(spark, "occupation_lookup", [("ARMY COOK", 1, 0)])
    out = {r.person_id: r.occ_code for r in E.hospital_evidence(events, lookup).collect()}
    assert out == {1: "5155", 2: "army cook"}


def test_census_difficulty_scale(spark):
    answers = ["1", "2", "3", "4", "7", "9"]
    rows = [dict(person_id=1, collection="CEN2018", ref_date=d("2018-03-06"), age_code="040",
                 dffcl_hearing=a) for a in answers]
    rows.append(dict(person_id=2, collection="CEN2018", age_code="004", dffcl_hearing="1"))
    rows.append(dict(person_id=3, collection="CEN2018", age_code=None, dffcl_hearing="1"))
    out = D.census_disability(survey(spark, rows)).collect()
    assert sorted((r.dv_hearing is None, r.dv_hearing) for r in out) == sorted(
        (v is None, v) for v in [0, 1, 2, 2, None, None])
    assert {r.event_date for r in out} == {d("2018-03-05")}


def test_care_walking_combines_items(spark):
    care = frame(spark, "care_assessments", [
        (1, 1, d("2020-01-01"), "HC", None, None, 0, 8, 1),
        (2, 2, d("2020-01-01"), "LTCF", None, None, 8, None, 8),
        (3, 3, d("2020-01-01"), "ca ", 0, 0, 0, 0, 0)])
    out = {r.person_id: r.dv_walking for r in D.care_disability(care).collect()}
    assert out == {1: 1, 2: None}


def test_overall_severity_and_empty_rows(spark):
    obs = frame(spark, "person_id bigint, record_source string, event_date date, dv_hearing int, "
                       "dv_seeing int, dv_walking int, dv_remembering int, dv_washing int, "
                       "dv_communication int",
                [(1, "GSS", d("2020-01-01"), 0, 1), (2, "GSS", d("2020-01-01"))])
    out = D.overall_severity(obs).collect()
    assert [(r.person_id, r.overall_dv_indication, r.any_functional_disability) for r in out] == [
        (1, 1, 0)]


LONG = "person_id bigint, record_source string, event_date date, func_disability_type string, " \
       "func_disability_ind int"


def test_spell_ends_the_day_before_the_next_observation(spark):
    long = frame(spark, LONG, [(1, "CEN2018", d("2018-03-05"), "hearing", 1),
                               (1, "GSS", d("2019-06-30"), "hearing", 1)])
    out = sorted((r.startdate, r.finishdate) for r in D.observation_spells(long).collect())
    assert out == [(d("2018-03-05"), d("2019-06-29")), (d("2019-06-30"), dt.date(9999, 12, 31))]
    condensed = D.condensed_spells(long).collect()
    assert len(condensed) == 2  # the source changed


def test_same_day_tie_keeps_the_higher_level_open(spark):
    long = frame(spark, LONG, [(1, "GSS", d("2020-01-10"), "walking", 2),
                               (1, "HLFS", d("2020-01-10"), "walking", 0),
                               (1, "GSS", None, "walking", 1)])
    out = {r.func_disability_ind: (r.startdate, r.finishdate)
           for r in D.observation_spells(long).collect()}
    assert out[0] == (d("2020-01-10"), d("2020-01-09"))
    assert out[2] == (d("2020-01-10"), dt.date(9999, 12, 31))
    assert out[1] == (None, d("2020-01-09"))


def test_condensing_merges_equal_consecutive_rows(spark):
    long = frame(spark, LONG, [(1, "GSS", d("2020-01-01"), "seeing", 1),
                               (1, "GSS", d("2021-01-01"), "seeing", 1),
                               (1, "GSS", d("2022-01-01"), "seeing", 2)])
    out = sorted((r.startdate, r.finishdate, r.func_disability_ind)
                 for r in D.condensed_spells(long).collect())
    assert out == [(d("2020-01-01"), d("2021-12-31"), 1), (d("2022-01-01"), dt.date(9999, 12, 31), 2)]


def test_latest_observation_prefers_dates_then_source_name(spark):
    scored = frame(spark, "person_id bigint, record_source string, event_date date, dv_hearing int",
                   [(1, "IRAI", d("2020-01-01"), 1), (1, "GSS", d("2020-01-01"), 2),
                    (1, "HLFS", None, 0), (2, "HLFS", None, 0)])
    out = {r.person_id: (r.record_source, r.dv_hearing) for r in D.latest_observation(scored).collect()}
    assert out == {1: ("GSS", 2), 2: ("HLFS", 0)}


def test_census_award_codes(spark):
    rows = [dict(person_id=i, collection="CEN2018", highest_qual_code=c)
            for i, c in enumerate(["07", "11", "00", "10 ", None])]
    out = sorted(r.qualification_level for r in A.census_awards(survey(spark, rows)).collect())
    assert out == [-1, 7, 10]


def test_counter_awards_one_per_positive_level(spark):
    edu = frame(spark, "education_records",
                [(1, "industry", "12", None, None, None, None, None, d("2019-05-01"),
                  0, 3, 0, 1, 0, 0, 0, 0),
                 (2, "industry", "12", None, None, None, None, None, None, 1)])
    out = sorted(r.qualification_level for r in A.counter_awards(edu).collect())
    assert out == [2, 4]


AWARDS = "person_id bigint, provider_code int, event_date date, qualification_level int, source string"


def test_highest_level_spells_start_at_new_records(spark):
    awards = frame(spark, AWARDS, [(1, None, d("2010-01-01"), -1, "cen2013"),
                                   (1, 5, d("2011-01-01"), 3, "second"),
                                   (1, 6, d("2012-01-01"), 2, "second"),
                                   (1, 7, d("2013-01-01"), 7, "tertiary"),
                                   (1, 7, d("2013-01-01"), 4, "tertiary")])
    out = sorted((r.startdate, r.qualification_level, r.finishdate)
                 for r in A.highest_level_spells(awards).collect())
    assert out == [(d("2010-01-01"), -1, d("2010-12-31")), (d("2011-01-01"), 3, d("2012-12-31")),
                   (d("2013-01-01"), 7, dt.date(9999, 12, 31))]


def test_quarterly_highest_tie_breaks(spark):
    awards = frame(spark, AWARDS, [(1, None, d("2019-01-01"), 5, "x"),
                                   (1, 9, d("2019-01-01"), 5, "x"),
                                   (1, 3, d("2019-06-01"), 5, "x"),
                                   (1, 1, d("2020-08-15"), 6, "x"),
                                   (2, None, d("2020-09-30"), -1, "x"),
                                   (3, 4, d("2030-01-01"), 9, "x")])
    q = [d("2020-07-01"), d("2020-10-01")]
    out = {(r.person_id, r.quarter): (r.qualification_level, r.provider_code)
           for r in A.quarterly_highest(awards, q).collect()}
    assert out == {(1, q[0]): (6, 1), (1, q[1]): (6, 1), (2, q[0]): (-1, None), (2, q[1]): (-1, None)}
    bands = {r.person_id: (r.qual_level__1_3, r.qual_level__4_6, r.qual_level__7_10)
             for r in A.level_bands(A.quarterly_highest(awards, q)).collect()}
    assert bands == {1: (0, 1, 0), 2: (0, 0, 0)}


def test_panel_refresh_nulls_unmatched_rows_and_is_idempotent(spark):
    panel = frame(spark, "person_id bigint, quarter date, qual_level__1_3 smallint, "
                         "qual_level__4_6 smallint, qual_level__7_10 smallint",
                  [(1, d("2020-07-01"), 1, 1, 1), (2, d("2020-07-01"), 1, 0, 0)])
    bands = frame(spark, "person_id bigint, quarter date, qual_level__1_3 smallint, "
                         "qual_level__4_6 smallint, qual_level__7_10 smallint",
                  [(1, d("2020-07-01"), 0, 0, 1)])
    cols = A.BAND_COLUMNS
    once = A.refresh_columns(panel, bands, ["person_id", "quarter"], cols)
    twice = A.refresh_columns(once, bands, ["person_id", "quarter"], cols)
    expect = {(1, d("2020-07-01"), 0, 0, 1), (2, d("2020-07-01"), None, None, None)}
    assert {tuple(r) for r in once.collect()} == expect
    assert {tuple(r) for r in twice.collect()} == expect
    with pytest.raises(A.DuplicateKeys):
        A.assert_unique(bands.unionByName(bands), ["person_id", "quarter"])


def test_link_acceptance_rules(spark):
    flagged = frame(spark, "health_id bigint, welfare_id bigint, welfare_nbr bigint, "
                           "branch string, intake_year int, bad_id_flag int",
                    [(101, 201, 301, "army", 1970, 0),
                     (102, 202, None, "navy", 1971, 0),
                     (103, 203, 303, "air", 1972, 1),
                     (104, 204, None, "army", 1973, 1),
                     (105, 205, 305, "army", 1974, 0)])
    conc = frame(spark, "concordance", [(1, 101, 201), (2, 102, None), (3, 103, 203),
                                        (4, 104, 204), (5, 105, 205), (6, 999, 999)])
    welfare = frame(spark, "welfare_numbers", [(1, 201, 301), (3, 203, 303), (7, 205, 305)])
    resolved = K.resolve_links(flagged, conc, welfare)
    got = {r.person_id: r.match_quality for r in K.accept_links(flagged, conc, welfare).collect()}
    assert got == {1: "3 agency ids - all linked - all person ids agree",
                   2: "2 agency ids - one or more failures to link - all person ids agree",
                   3: "3 agency ids - all linked - all person ids agree - id duplicated elsewhere"}
    counts = {r.health_id: (r.n_agency_ids, r.n_failures_to_link, r.n_linked_ids,
                            r.n_distinct_persons) for r in resolved.collect()}
    assert counts[102] == (2, 1, 1, 1) and counts[105] == (3, 0, 3, 2)
    assert all(a == f + n for a, f, n, _ in counts.values())


def test_accepted_rows_are_those_of_the_product_with_one_person(spark):
    import random
    rng = random.Random(3)
    ids = [None, *range(1, 9)]
    # Made-up crosswalks in which ids are held by several persons and rows are repeated.
    conc = frame(spark, "concordance", [(rng.randrange(1, 7), rng.choice(ids), rng.choice(ids))
                                        for _ in range(40)])
    welfare = frame(spark, "welfare_numbers", [(rng.randrange(1, 7), 1, rng.choice(ids[1:]))
                                               for _ in range(15)])
    roster = frame(spark, "service_roster", [tuple(rng.choice(ids) for _ in range(3))
                                             for _ in range(150)])
    flagged = K.conflict_flags(K.dedupe_roster(roster)).withColumn(
        "bad_id_flag", F.col("bad_id_flag") * (F.coalesce("health_id", F.lit(0)) % 2).cast("int"))
    product = K.resolve_links(flagged, conc, welfare).filter(
        (F.col("n_distinct_persons") == 1) & ((F.col("bad_id_flag") == 0) | (
            (F.col("n_failures_to_link") == 0) & (F.col("n_agency_ids") == 3))))
    accepted = K.accepted_rows(flagged, conc, welfare)
    assert accepted.columns == [*product.columns, "person_id"]
    found = Counter(map(tuple, accepted.drop("person_id").collect()))
    assert found == Counter(map(tuple, product.collect())) and max(found.values()) > 1
    assert accepted.filter(F.coalesce("person_health", "person_welfare", "person_nbr")
                           != F.col("person_id")).count() == 0


def test_ids_held_by_thousands_of_persons_on_every_route(spark):
    people = range(1, 5_001)
    conc = frame(spark, "concordance", [(p, 1, 1) for p in people])
    welfare = frame(spark, "welfare_numbers", [(p, 1, 1) for p in people if p > 2_000])
    flagged = K.conflict_flags(frame(spark, "service_roster", [(1, 1, 1), (None, None, None)]))
    # All combinations of these persons would be 75 billion rows.
    links = K.accept_links(flagged, conc, welfare)
    assert sorted(r.person_id for r in links.collect()) == list(range(2_001, 5_001))


def test_conflict_flags_count_partners_and_ignore_null_ids(spark):
    roster = frame(spark, "service_roster", [(1, 10, 100), (2, 10, None), (None, None, 100),
                                             (None, None, None)])
    out = {(r.health_id, r.welfare_id, r.welfare_nbr): r
           for r in K.conflict_flags(K.dedupe_roster(roster)).collect()}
    r = out[(1, 10, 100)]
    assert (r.welfare_to_health, r.welfare_to_nbr, r.nbr_to_health, r.bad_id_flag) == (2, 1, 1, 1)
    empty = out[(None, None, None)]
    assert [empty[c] for c in K.PARTNER_COLUMNS] == [0] * 6 and empty.bad_id_flag == 0


def test_agreement_labels_match_pairwise_labels(spark):
    roster = frame(spark, "service_roster", [(None, 1, None), (None, 2, None), (None, 3, None),
                                             (None, 4, None), (None, None, None)])
    conc = frame(spark, "concordance", [(10, None, 1), (20, None, 2), (30, None, 3), (31, None, 3)])
    welfare = frame(spark, "welfare_numbers", [(10, 1, 5), (21, 2, 6), (30, 3, 7), (40, 4, 8)])
    got = {r.group_label: r.n for r in K.crosswalk_agreement(roster, conc, welfare).collect()}
    assert got == {"Match": 2, "Different": 2, "Only welfare_numbers table": 1, "Both null": 0}


def test_residence_needs_both_dates(spark):
    links = spark.createDataFrame([(1,), (2,), (2,)], "person_id bigint")
    spells = frame(spark, "residence_spells", [(1, d("2020-01-01"), None),
                                               (2, d("2019-01-01"), d("2021-01-01"))])
    people = frame(spark, "people", [(1, 1950, "1", 1)])
    out = sorted(tuple(r) for r in V.resident_flag(links, spells, people).collect())
    assert out == [(1, 0, 1), (2, 1, None), (2, 1, None)]


def test_age_labels_are_top_coded(spark):
    df = spark.createDataFrame([(1931,), (1932,), (None,)], "birth_year int")
    out = [r[0] for r in df.select(V.age_label(df.birth_year, 2021)).collect()]
    assert out == ["90+", "89", None]


def test_support_needs_set_listed_measures_to_two(spark):
    needs = frame(spark, "person_id bigint, assessment_id bigint, client_id bigint, code int",
                  [(1, 10, 100, 1003), (1, 10, 100, 1111), (1, 10, 100, 9999), (2, 20, 200, 1201)])
    assessments = frame(spark, "person_id bigint, assessment_id bigint, client_id bigint, "
                               "completed_text string",
                        [(1, 10, 100, "05MAR19 10:00"), (2, 20, 200, "not a date")])
    out = Counter((r.person_id, r.event_date, r.dv_hearing, r.dv_walking, r.dv_remembering)
                  for r in D.support_need_measures(needs, assessments).collect())
    assert out == Counter([(1, d("2019-03-05"), None, 2, None), (1, d("2019-03-05"), None, None, None),
                           (1, d("2019-03-05"), 2, None, None), (2, None, None, None, 2)])


def test_claims_journeys_and_visas(spark):
    claims = frame(spark, "person_id bigint, lodgement_date date, occupation_text string",
                   [(1, d("2019-01-02"), "armed forces  "), (2, d("2019-01-03"), "ARMED FORCE")])
    out = E.claim_text_evidence(claims).collect()
    assert [(r.person_id, r.source, r.occ_code, r.start_date) for r in out] == [
        (1, "ACC", "51551", d("2019-01-02"))]
    journeys = frame(spark, "person_id bigint, journey_date date, occupation_code string",
                     [(1, d("2019-02-01"), "1392"), (2, d("2019-02-02"), "441111 "),
                      (3, d("2019-02-03"), "139"), (4, d("2019-02-04"), "4411 1"), (5, None, None)])
    got = {r.person_id: r.occ_standard for r in E.journey_length_evidence(journeys).collect()}
    assert got == {1: "ANZSCO 2006 4-digit", 2: "ANZSCO 2006 6-digit"}
    occ = frame(spark, "person_id bigint, application_id bigint, occupation_code string, scheme int",
                [(1, 10, "51551", 0), (1, 10, "51551", 0), (2, 20, "441111", 1),
                 (3, 30, "441111", 0), (4, 40, "51551", 1)])
    dec = frame(spark, "person_id bigint, application_id bigint, decision_date date",
                [(1, 10, d("2018-05-01")), (2, 20, d("2018-06-01")), (3, 30, d("2018-07-01"))])
    visas = sorted((r.person_id, r.start_date) for r in E.visa_scheme_evidence(occ, dec).collect())
    assert visas == [(1, d("2018-05-01")), (2, d("2018-06-01"))]


def test_resolve_links_with_an_id_held_by_many_persons(spark):
    # Made-up crosswalk: health id 1 is held by 400 persons.
    conc_rows = [(p, 1, None) for p in range(1000, 1400)] + [(5, 2, 20), (6, None, 21)]
    conc = frame(spark, "concordance", conc_rows)
    welfare = frame(spark, "welfare_numbers", [(5, 20, 200), (7, 22, 200)])
    flagged = frame(spark, "health_id bigint, welfare_id bigint, welfare_nbr bigint, "
                           "branch string, intake_year int, bad_id_flag int",
                    [(1, None, None, "army", 1970, 0), (1, 21, 200, "navy", 1971, 0),
                     (2, 20, 200, "air", 1972, 0), (None, None, None, None, None, 0),
                     (3, None, None, "army", 1973, 0)])
    got = Counter((r.health_id, r.welfare_id, r.welfare_nbr, r.person_health, r.person_welfare,
                   r.person_nbr) for r in K.resolve_links(flagged, conc, welfare).collect())

    def matches(rows, key_index, value):
        hits = [r[0] for r in rows if value is not None and r[key_index] == value]
        return hits or [None]
    want = Counter()
    for h, w, n, *_ in [tuple(r) for r in flagged.collect()]:
        for ph in matches(conc_rows, 1, h):
            for pw in matches(conc_rows, 2, w):
                for pn in matches([(5, 20, 200), (7, 22, 200)], 2, n):
                    want[(h, w, n, ph, pw, pn)] += 1
    assert got == want
    assert sum(got.values()) == 400 + 400 * 2 + 2 + 1 + 1


def test_a_person_with_a_third_of_all_observations(spark):
    import random
    rng = random.Random(11)
    rows = []
    for i in range(6000):
        person = 1 if i % 3 == 0 else rng.randrange(2, 400)
        day = dt.date(2000, 1, 1) + dt.timedelta(days=rng.randrange(0, 8000))
        rows.append((person, rng.choice(["GSS", "HLFS", "IRAI"]), day, "hearing",
                     rng.randrange(0, 3)))
    long = frame(spark, LONG, rows)
    spells = D.observation_spells(long).collect()
    assert len(spells) == len(rows)
    mine = sorted(((r[2], r[4], r[1]) for r in rows if r[0] == 1))
    got = sorted((r.startdate, r.func_disability_ind, r.record_source, r.finishdate)
                 for r in spells if r.person_id == 1)
    for (start, ind, src), nxt, spell in zip(mine, mine[1:] + [None], got):
        finish = dt.date(9999, 12, 31) if nxt is None else nxt[0] - dt.timedelta(days=1)
        assert spell == (start, ind, src, finish)
    scored = frame(spark, "person_id bigint, record_source string, event_date date, dv_hearing int",
                   [(p, s, day, v) for p, s, day, _, v in rows])
    latest = {r.person_id: (r.event_date, r.record_source) for r in
              D.latest_observation(scored.dropDuplicates(["person_id", "record_source",
                                                          "event_date"])).collect()}
    newest = max(day for p, _, day, _, _ in rows if p == 1)
    assert latest[1] == (newest, min(s for p, s, day, _, _ in rows if p == 1 and day == newest))


def test_texts_match_exactly_on_request(spark):
    lookup = frame(spark, "occupation_lookup", [("ARMY", 1, 0), ("BAKER", 0, 0)])
    roles = frame(spark, "registration_id bigint, reg_kind string, role string, person_id bigint, "
                         "occupation_text string, start_date date, end_date date",
                  [(i, "birth", "party1", i, text) for i, text in
                   enumerate(["ARMY", "Army", "ARMY ", " ARMY", "BAKER", "army"])])
    people = lambda rows: sorted(r.person_id for r in rows.collect())
    assert people(E.text_evidence(roles, lookup)) == [0, 1, 2, 5]
    assert people(E.text_evidence(roles, lookup, exact=True)) == [0]
