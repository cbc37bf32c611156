"""Declared schemas of the input tables and reads that check them.

Every job reads its inputs through :func:`read_table`, which compares the stored
schema with the declared one before any data is touched and fails with all problems
listed if a column is missing or has another type. Only the declared columns are
selected, so Parquet scans read nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortkit.functions.columns import schema_of


def _schema(spec: str) -> T.StructType:
    return schema_of(spec)


MONEY = "decimal(18,2)"

DECLARED: dict[str, T.StructType] = {
    "people": _schema(
        "person_id bigint, birth_year int, sex_code string, spine_ind int, "
        "eth_grp1 int, eth_grp2 int, eth_grp3 int, eth_grp4 int, eth_grp5 int, eth_grp6 int"),
    "residence_spells": _schema("person_id bigint, start_date date, end_date date"),
    "survey_returns": _schema(
        "person_id bigint, collection string, ref_date date, occupation_code string, "
        "industry_code string, occupation_code_old string, industry_code_old string, "
        "age_code string, highest_qual_code string, dffcl_hearing string, dffcl_seeing string, "
        "dffcl_walking string, dffcl_remembering string, dffcl_washing string, "
        "dffcl_communicating string"),
    "payroll_returns": _schema(
        f"person_id bigint, employer_id bigint, period_date date, gross_amt {MONEY}, "
        "received_ts timestamp"),
    "benefit_payments": _schema(
        f"person_id bigint, tier int, serv_code string, start_date date, end_date date, "
        f"period_days int, daily_amt {MONEY}, app_date date, decision_date date, lump_amt {MONEY}"),
    "occupation_lookup": _schema("occ_text_raw string, service_related int, ex_service int"),
    "registrations": _schema(
        "registration_id bigint, reg_kind string, event_year int, event_month int, "
        "event_date date, subject_id bigint, subject_occupation_text string, party1_id bigint, "
        "party1_occupation_text string, party2_id bigint, party2_occupation_text string"),
    "care_assessments": _schema(
        "assessment_id bigint, person_id bigint, assessment_date date, assessment_type string, "
        "hearing_code int, vision_light_code int, adl_walking_code int, stairs_perform_code int, "
        "stairs_capacity_code int, easily_distracted_code int, adl_bathing_code int, "
        "scale_comm_code int, short_term_mem_ind int, procedural_mem_ind int, "
        "situational_mem_ind int, long_term_mem_ind int, res_hist_intellect_ind int"),
    "education_records": _schema(
        "person_id bigint, source string, provider_code string, year_nbr int, level_code int, "
        "eligibility_code string, leaving_yr_lvl int, highest_attain_code int, end_date date, "
        "level1_awarded int, level2_awarded int, level3_awarded int, level4_awarded int, "
        "level5_awarded int, level6_awarded int, level7_awarded int, level8_awarded int"),
    "service_roster": _schema(
        "health_id bigint, welfare_id bigint, welfare_nbr bigint, branch string, intake_year int"),
    "concordance": _schema("person_id bigint, health_id bigint, welfare_id bigint"),
    "welfare_numbers": _schema("person_id bigint, welfare_id bigint, welfare_nbr bigint"),
    "occupation_records": _schema(
        "person_id bigint, source string, start_date date, end_date date, occupation_code string, "
        "occupation_text string, application_id bigint, scheme int"),
    "visa_decisions": _schema("person_id bigint, application_id bigint, decision_date date"),
    "support_needs": _schema("person_id bigint, assessment_id bigint, client_id bigint, code int"),
    "needs_assessments": _schema(
        "person_id bigint, assessment_id bigint, client_id bigint, completed_text string"),
}


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` naming every missing or differently typed column."""
    stored = {f.name.lower(): f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        got = stored.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType and not _compatible(got, field.dataType):
            problems.append(f"column {field.name} is {got.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def _compatible(got: T.DataType, declared: T.DataType) -> bool:
    # A timestamp stored without a zone reads as the same instants under a UTC session.
    return isinstance(got, T.TimestampNTZType) and isinstance(declared, T.TimestampType)


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``root/name.parquet`` after checking it against its declared schema."""
    declared = schema or DECLARED[name]
    df = spark.read.parquet(table_path(root, name))
    check_schema(df.schema, declared, name)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def read_lookup(spark: SparkSession, path: str, schema: T.StructType | None = None,
                fmt: str | None = None) -> DataFrame:
    """Load a hand-coded lookup from CSV (with a header row) or Parquet by declared schema.

    CSV files are read with the declared schema, never an inferred one; a missing
    header column fails the load.
    """
    declared = schema or DECLARED["occupation_lookup"]
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).schema
        names = {h.name.lower() for h in header.fields}
        missing = [f.name for f in declared.fields if f.name.lower() not in names]
        if missing:
            raise SchemaMismatch(f"{path}: missing column " + ", missing column ".join(missing))
        return (spark.read.option("header", True).option("mode", "FAILFAST")
                .schema(declared).csv(path))
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, path)
    return df.select(*[f.name for f in declared.fields])


class Inputs:
    """The input tables under one folder, each read once per instance and validated."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in DECLARED:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
