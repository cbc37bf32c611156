"""Occupation and industry evidence of defence service.

Every evidence row has the schema ``(person_id, source, occ_code, ind_code,
start_date, end_date, occ_service, ind_defence, ex_service)``: one signal from one
record. ``occ_service`` and ``ind_defence`` say which criterion matched, so a row
found by industry alone carries ``occ_service = 0``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit import presets as P
from cohortkit.functions import (begins_with, code, first_of_month, flag, in_codes, last_of_month, text_key)

EVIDENCE_COLUMNS = ("person_id", "source", "occ_code", "ind_code", "start_date", "end_date",
                    "occ_service", "ind_defence", "ex_service")
ROLE_COLUMNS = ("registration_id", "reg_kind", "role", "person_id", "occupation_text",
                "start_date", "end_date")


def _tag(column: str, tags: Mapping[str, str]) -> Column:
    expr = None
    for value, tag in tags.items():
        cond = F.col(column) == value
        expr = F.when(cond, F.lit(tag)) if expr is None else expr.when(cond, F.lit(tag))
    return expr


def _coded_rule(occupations: Sequence[str], industry: str) -> tuple[Column, dict[str, Column]]:
    """Which census and social survey rows are evidence, and their evidence columns."""
    census = F.col("collection").isin("CEN2013", "CEN2018")
    gss = F.col("collection") == "GSS"
    occ = F.coalesce(in_codes("occupation_code", occupations), F.lit(False))
    ind = F.coalesce(code("industry_code") == industry, F.lit(False))
    cols = {
        "person_id": F.col("person_id"),
        "source": _tag("collection", P.SURVEY_SOURCE_TAGS),
        "occ_code": F.col("occupation_code"),
        "ind_code": F.when(census, F.col("industry_code")),
        "start_date": F.col("ref_date"), "end_date": F.col("ref_date"),
        "occ_service": flag(occ),
        "ind_defence": F.when(census, flag(ind)),
        "ex_service": F.lit(None).cast("int"),
    }
    return (census & (occ | ind)) | (gss & occ), cols


def coded_evidence(survey: DataFrame, occupations: Sequence[str] = P.DEFENCE_OCCUPATIONS,
                   industry: str = P.DEFENCE_INDUSTRY) -> DataFrame:
    """Census and social survey rows whose occupation (or, for censuses, industry) code
    is a defence code, flagged separately by criterion."""
    keep, cols = _coded_rule(occupations, industry)
    wanted = F.col("collection").isin("CEN2013", "CEN2018", "GSS") & (
        begins_with("occupation_code", occupations) | begins_with("industry_code", [industry]))
    return survey.filter(wanted).filter(keep).select(*[cols[c].alias(c) for c in EVIDENCE_COLUMNS])


def _era_rule(occupations: Sequence[str], industry: str, old_occupation: str,
              old_industry: str, old_until: dt.date,
              six_digit_from: dt.date) -> tuple[Column, dict[str, Column]]:
    """Which labour force survey rows are evidence, and their evidence columns."""
    d = F.col("ref_date")
    old = d < F.lit(old_until)
    occ = F.coalesce((old & (code("occupation_code_old") == old_occupation))
                     | ((d > F.lit(six_digit_from)) & in_codes("occupation_code", occupations)),
                     F.lit(False))
    ind = F.coalesce((old & (code("industry_code_old") == old_industry))
                     | (~old & (code("industry_code") == industry)), F.lit(False))
    s = P.HLFS_STANDARDS
    cols = {
        "person_id": F.col("person_id"),
        "source": F.lit(P.SURVEY_SOURCE_TAGS["HLFS"]),
        "occ_code": F.when(old, F.col("occupation_code_old")).otherwise(F.col("occupation_code")),
        "ind_code": F.when(old, F.col("industry_code_old")).otherwise(F.col("industry_code")),
        "start_date": d, "end_date": d,
        "occ_standard": (F.when(old, F.lit(s["occ_old"]))
                          .when(d < F.lit(six_digit_from), F.lit(s["occ_three"]))
                          .otherwise(F.lit(s["occ_six"]))),
        "ind_standard": F.when(old, F.lit(s["ind_old"])).otherwise(F.lit(s["ind_new"])),
        "occ_service": flag(occ), "ind_defence": flag(ind),
        "ex_service": F.lit(None).cast("int"),
    }
    return (F.col("collection") == "HLFS") & d.isNotNull() & (occ | ind), cols


ERA_COLUMNS = EVIDENCE_COLUMNS[:6] + ("occ_standard", "ind_standard") + EVIDENCE_COLUMNS[6:]


def era_evidence(survey: DataFrame, occupations: Sequence[str] = P.DEFENCE_OCCUPATIONS,
                 industry: str = P.DEFENCE_INDUSTRY,
                 old_occupation: str = P.HLFS_OLD_OCCUPATION,
                 old_industry: str = P.HLFS_OLD_INDUSTRY,
                 old_until: dt.date = P.HLFS_OLD_STANDARD_END,
                 six_digit_from: dt.date = P.HLFS_SIX_DIGIT_FROM) -> DataFrame:
    """Labour force survey rows marking defence work, where the code columns, lists and
    standard labels depend on the record date.

    Before 2009 the old occupation and industry columns apply. From 2009 the current
    industry code applies; the six-digit occupation list applies only after
    ``six_digit_from``. A record dated exactly ``six_digit_from`` is labelled six-digit
    but cannot match on occupation, so labels and matches are separate predicates.
    Date comparisons (not year extraction) keep the era filters pushable to the scan.
    """
    keep, cols = _era_rule(occupations, industry, old_occupation, old_industry, old_until,
                           six_digit_from)
    wanted = (begins_with("occupation_code", occupations) | begins_with("industry_code", [industry])
              | begins_with("occupation_code_old", [old_occupation])
              | begins_with("industry_code_old", [old_industry]))
    return survey.filter(wanted).filter(keep).select(*[cols[c].alias(c) for c in ERA_COLUMNS])


def survey_evidence(survey: DataFrame) -> DataFrame:
    """Census, social survey and labour force survey evidence from one scan of the
    survey returns; equal to the union of :func:`coded_evidence` and
    :func:`era_evidence` without the standard labels."""
    coded_keep, coded = _coded_rule(P.DEFENCE_OCCUPATIONS, P.DEFENCE_INDUSTRY)
    era_keep, era = _era_rule(P.DEFENCE_OCCUPATIONS, P.DEFENCE_INDUSTRY, P.HLFS_OLD_OCCUPATION,
                              P.HLFS_OLD_INDUSTRY, P.HLFS_OLD_STANDARD_END,
                              P.HLFS_SIX_DIGIT_FROM)
    is_hlfs = F.col("collection") == "HLFS"
    wanted = (begins_with("occupation_code", P.DEFENCE_OCCUPATIONS)
              | begins_with("industry_code", [P.DEFENCE_INDUSTRY])
              | begins_with("occupation_code_old", [P.HLFS_OLD_OCCUPATION])
              | begins_with("industry_code_old", [P.HLFS_OLD_INDUSTRY]))
    return survey.filter(wanted).filter(coded_keep | era_keep).select(*[
        F.when(is_hlfs, era[c]).otherwise(coded[c]).alias(c) for c in EVIDENCE_COLUMNS])


def registration_roles(regs: DataFrame) -> DataFrame:
    """One row per person named with an occupation on a registration.

    Each registration offers a subject (child or deceased) and two parties (parents or
    partners); a role is kept when both its id and its text are present. Births and
    deaths are dated by their month, marriages and civil unions by their day. All roles
    come from one scan through ``inline``.
    """
    kind = F.col("reg_kind")
    by_month = kind.isin("birth", "death")
    by_day = kind.isin("marriage", "civil_union")
    start = (F.when(by_month, first_of_month(F.col("event_year"), F.col("event_month")))
              .when(by_day, F.col("event_date")))
    end = (F.when(by_month, last_of_month(F.col("event_year"), F.col("event_month")))
            .when(by_day, F.col("event_date")))
    roles = F.array(*[F.struct(F.lit(r).alias("role"), F.col(f"{r}_id").alias("person_id"),
                               F.col(f"{r}_occupation_text").alias("occupation_text"))
                      for r in ("subject", "party1", "party2")])
    present = F.filter(roles, lambda r: r["person_id"].isNotNull()
                       & r["occupation_text"].isNotNull())
    return (regs.select("registration_id", "reg_kind", start.alias("start_date"),
                        end.alias("end_date"), F.inline(present))
                .select(*ROLE_COLUMNS))


def service_lookup(lookup: DataFrame, exact: bool = False) -> DataFrame:
    """Service-related lookup rows keyed for matching free text, or keyed by the text itself
    if ``exact``."""
    key = F.col("occ_text_raw") if exact else text_key("occ_text_raw")
    return lookup.filter(F.col("service_related") == 1).select(key.alias("text_key"), "ex_service")


def text_evidence(roles: DataFrame, lookup: DataFrame,
                  tags: Mapping[str, str] = P.REGISTRATION_SOURCE_TAGS,
                  exact: bool = False) -> DataFrame:
    """Registration roles whose occupation text matches a service-related lookup entry, as
    evidence rows. Letter case and trailing blanks are ignored unless ``exact``."""
    keyed = service_lookup(lookup, exact)
    key = F.col("occupation_text") if exact else text_key("occupation_text")
    matched = roles.join(keyed, key == keyed["text_key"])
    return matched.select(
        "person_id", _tag("reg_kind", tags).alias("source"),
        F.col("occupation_text").alias("occ_code"), F.lit(None).cast("string").alias("ind_code"),
        "start_date", "end_date", F.lit(1).alias("occ_service"),
        F.lit(None).cast("int").alias("ind_defence"), F.col("ex_service").cast("int"))


def evidence_stack(survey: DataFrame, regs: DataFrame, lookup: DataFrame) -> DataFrame:
    """All occupation and industry evidence on one schema; nothing merged or dropped."""
    return (survey_evidence(survey)
            .unionByName(text_evidence(registration_roles(regs), lookup))
            .select(*EVIDENCE_COLUMNS))


def text_code_profile(roles: DataFrame, lookup: DataFrame, term: str = "ARMY") -> DataFrame:
    """Distinct people per stored occupation text containing ``term`` (any case), and
    whether the text is already a service-related lookup entry."""
    keyed = service_lookup(lookup).select("text_key").distinct().withColumn("hit", F.lit(1))
    found = roles.filter(F.upper(F.col("occupation_text")).contains(term.upper()))
    counts = found.groupBy("occupation_text").agg(F.count_distinct("person_id").alias("n_people"))
    joined = counts.join(keyed, text_key("occupation_text") == keyed["text_key"],
                         "left")
    return joined.select("occupation_text", "n_people",
                         F.coalesce(F.col("hit"), F.lit(0)).alias("in_lookup"))


def uncoded_texts(roles: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct occupation text forms (upper case, no trailing blanks) not yet in the
    lookup, with how many people and roles carry each."""
    coded = lookup.select(text_key("occ_text_raw").alias("form")).distinct()
    forms = (roles.select(text_key("occupation_text").alias("form"), "person_id")
                  .filter(F.trim(F.col("form")) != ""))
    new = forms.join(coded, "form", "left_anti")
    return (new.groupBy("form")
               .agg(F.count_distinct("person_id").alias("n_people"), F.count("*").alias("n_roles"))
               .withColumnRenamed("form", "occupation_text"))


def text_versus_code(evidence: DataFrame) -> DataFrame:
    """People found by coded sources, by free-text registrations, or both."""
    by_code = F.col("source").isin("CEN13", "CEN18", "GSS18", "HLFS") & (F.col("occ_service") == 1)
    by_text = F.col("source").isin("BIR", "MAR", "CIV", "DEA")
    people = (evidence.filter(by_code | by_text)
              .groupBy("person_id")
              .agg(F.max(flag(by_code)).alias("by_code"), F.max(flag(by_text)).alias("by_text")))
    return people.groupBy("by_code", "by_text").agg(F.count("*").alias("n_people"))


# ---- claims, journeys, visas and hospital events ----

def claim_text_evidence(claims: DataFrame, text: str = "ARMED FORCES",
                        emitted_code: str = "51551") -> DataFrame:
    """Injury claims whose occupation text is the armed forces, dated at lodgement.

    Expects ``person_id, lodgement_date, occupation_text``.
    """
    kept = claims.filter(text_key("occupation_text") == text.upper())
    return kept.select(
        "person_id", F.lit("ACC").alias("source"), F.lit(emitted_code).alias("occ_code"),
        F.lit(None).cast("string").alias("ind_code"), F.col("lodgement_date").alias("start_date"),
        F.col("lodgement_date").alias("end_date"), F.lit(1).alias("occ_service"),
        F.lit(None).cast("int").alias("ind_defence"), F.lit(None).cast("int").alias("ex_service"))


def journey_length_evidence(journeys: DataFrame,
                            codes_by_length: Mapping[int, Sequence[str]] | None = None,
                            labels: Mapping[int, str] | None = None) -> DataFrame:
    """Border journeys with a defence occupation code; the coding standard is inferred
    from the length of the code.

    Expects ``person_id, journey_date, occupation_code``.
    """
    codes_by_length = codes_by_length or {4: ("1392", "4411"), 6: P.DEFENCE_OCCUPATIONS}
    labels = labels or {4: "ANZSCO 2006 4-digit", 6: "ANZSCO 2006 6-digit"}
    c = code("occupation_code")
    matched = F.lit(False)
    standard = None
    for length, codes in codes_by_length.items():
        cond = (F.length(c) == length)
        matched = matched | (cond & c.isin(list(codes)))
        standard = F.when(cond, F.lit(labels[length])) if standard is None \
            else standard.when(cond, F.lit(labels[length]))
    kept = journeys.filter(F.coalesce(matched, F.lit(False)))
    return kept.select(
        "person_id", F.lit("Cust").alias("source"), F.col("occupation_code").alias("occ_code"),
        F.lit(None).cast("string").alias("ind_code"), F.col("journey_date").alias("start_date"),
        F.col("journey_date").alias("end_date"), standard.alias("occ_standard"),
        F.lit(1).alias("occ_service"), F.lit(None).cast("int").alias("ind_defence"),
        F.lit(None).cast("int").alias("ex_service"))


def visa_scheme_evidence(occupations: DataFrame, decisions: DataFrame,
                         scheme_codes: Mapping[int, Sequence[str]] | None = None) -> DataFrame:
    """Visa applications whose occupation is a defence code under its coding scheme,
    dated by the application's decision, with repeated signals removed.

    Expects ``occupations(person_id, application_id, occupation_code, scheme)`` and
    ``decisions(person_id, application_id, decision_date)``.
    """
    scheme_codes = scheme_codes or {0: ("51551",), 1: P.DEFENCE_OCCUPATIONS}
    c = code("occupation_code")
    cond = F.lit(False)
    for scheme, codes in scheme_codes.items():
        cond = cond | ((F.col("scheme") == scheme) & c.isin(list(codes)))
    kept = occupations.filter(F.coalesce(cond, F.lit(False)))
    dated = kept.join(decisions, ["person_id", "application_id"], "inner")
    return dated.select(
        "person_id", F.lit("IMMIG").alias("source"), F.col("occupation_code").alias("occ_code"),
        F.lit(None).cast("string").alias("ind_code"), F.col("decision_date").alias("start_date"),
        F.col("decision_date").alias("end_date"), F.lit(1).alias("occ_service"),
        F.lit(None).cast("int").alias("ind_defence"),
        F.lit(None).cast("int").alias("ex_service")).distinct()


def hospital_evidence(events: DataFrame, lookup: DataFrame,
                      codes: Sequence[str] = ("0111", "5155") + P.DEFENCE_OCCUPATIONS) -> DataFrame:
    """Hospital events whose occupation code is a defence code or whose occupation text
    is a service-related lookup entry; the code is shown when both exist.

    Expects ``person_id, start_date, end_date, occupation_code, occupation_text``.
    """
    keyed = service_lookup(lookup)
    joined = events.join(keyed,
                         text_key("occupation_text") == keyed["text_key"], "left")
    by_code = F.coalesce(in_codes("occupation_code", codes), F.lit(False))
    kept = joined.filter(by_code | keyed["text_key"].isNotNull())
    return kept.select(
        "person_id", F.lit("HOSP").alias("source"),
        F.when(by_code, F.col("occupation_code")).otherwise(F.col("occupation_text")).alias("occ_code"),
        F.lit(None).cast("string").alias("ind_code"), "start_date", "end_date",
        F.lit(1).alias("occ_service"), F.lit(None).cast("int").alias("ind_defence"),
        F.col("ex_service").cast("int"))
