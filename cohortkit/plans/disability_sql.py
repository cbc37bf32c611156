"""Reference SQL (DuckDB dialect) for the disability queries.

Each constant states what the matching query in :mod:`cohortkit.plans.disability`
returns, over views named after the input tables. They are written in plain
relational form (unions and self-joins) so that tests check the DataFrame versions,
which use single scans, composite aggregates and windows, against an independent
formulation.
"""

_CENSUS_SCALE = "CASE rtrim({c}) WHEN '1' THEN 0 WHEN '2' THEN 1 WHEN '3' THEN 2 WHEN '4' THEN 2 END"
_SURVEY_SCALE = ("CASE rtrim({c}) WHEN '11' THEN 0 WHEN '12' THEN 1 WHEN '13' THEN 2 "
                 "WHEN '14' THEN 2 END")
_ITEMS = [("dv_hearing", "dffcl_hearing"), ("dv_seeing", "dffcl_seeing"),
          ("dv_walking", "dffcl_walking"), ("dv_remembering", "dffcl_remembering"),
          ("dv_washing", "dffcl_washing"), ("dv_communication", "dffcl_communicating")]
MEASURES = ["dv_hearing", "dv_seeing", "dv_walking", "dv_remembering", "dv_washing",
            "dv_communication"]


def _recoded(scale: str) -> str:
    return ", ".join(f"CAST({scale.format(c=item)} AS INTEGER) AS {dv}" for dv, item in _ITEMS)


CENSUS_DISABILITY_RECODE_SQL = f"""
SELECT person_id, 'CEN2018' AS record_source, DATE '2018-03-05' AS event_date,
       {_recoded(_CENSUS_SCALE)}
FROM survey_returns
WHERE collection = 'CEN2018' AND rtrim(age_code) IS NOT NULL
  AND rtrim(age_code) NOT IN ('000', '001', '002', '003', '004')
"""

SURVEY_DISABILITY_RECODE_SQL = f"""
SELECT person_id, collection AS record_source, ref_date AS event_date,
       {_recoded(_SURVEY_SCALE)}
FROM survey_returns
WHERE collection IN ('HLFS', 'GSS')
"""

CARE_ASSESSMENT_RECODE_SQL = """
SELECT person_id, 'IRAI' AS record_source, assessment_date AS event_date,
  CAST(CASE WHEN hearing_code BETWEEN 2 AND 4 THEN 2 WHEN hearing_code = 1 THEN 1
            WHEN hearing_code = 0 THEN 0 END AS INTEGER) AS dv_hearing,
  CAST(CASE WHEN vision_light_code BETWEEN 2 AND 4 THEN 2 WHEN vision_light_code = 1 THEN 1
            WHEN vision_light_code = 0 THEN 0 END AS INTEGER) AS dv_seeing,
  CAST(CASE WHEN adl_walking_code BETWEEN 2 AND 6 OR stairs_perform_code BETWEEN 2 AND 6
                 OR stairs_capacity_code BETWEEN 2 AND 6 THEN 2
            WHEN adl_walking_code = 1 OR stairs_perform_code = 1 OR stairs_capacity_code = 1 THEN 1
            WHEN adl_walking_code = 0 OR stairs_perform_code = 0 OR stairs_capacity_code = 0 THEN 0
       END AS INTEGER) AS dv_walking,
  CAST(CASE WHEN short_term_mem_ind = 1 OR procedural_mem_ind = 1 OR situational_mem_ind = 1
                 OR long_term_mem_ind = 1 OR res_hist_intellect_ind = 1
                 OR easily_distracted_code = 2 THEN 2
            WHEN easily_distracted_code = 1 THEN 1
            WHEN short_term_mem_ind = 0 OR procedural_mem_ind = 0 OR situational_mem_ind = 0
                 OR long_term_mem_ind = 0 OR res_hist_intellect_ind = 0
                 OR easily_distracted_code = 0 THEN 0 END AS INTEGER) AS dv_remembering,
  CAST(CASE WHEN adl_bathing_code BETWEEN 2 AND 6 THEN 2 WHEN adl_bathing_code = 1 THEN 1
            WHEN adl_bathing_code = 0 THEN 0 END AS INTEGER) AS dv_washing,
  CAST(CASE WHEN scale_comm_code BETWEEN 3 AND 8 THEN 2 WHEN scale_comm_code BETWEEN 1 AND 2 THEN 1
            WHEN scale_comm_code = 0 THEN 0 END AS INTEGER) AS dv_communication
FROM care_assessments
WHERE assessment_type IS NOT NULL AND upper(rtrim(assessment_type)) <> 'CA'
"""

_MAXES = ", ".join(f"MAX({m}) AS {m}" for m in MEASURES)

DISABILITY_OBSERVATIONS_SQL = f"""
WITH recoded AS (
  {CENSUS_DISABILITY_RECODE_SQL}
  UNION ALL
  {SURVEY_DISABILITY_RECODE_SQL}
  UNION ALL
  {CARE_ASSESSMENT_RECODE_SQL}
)
SELECT person_id, record_source, event_date, {_MAXES}
FROM recoded
GROUP BY person_id, record_source, event_date
"""

_ANY_MEASURE = " OR ".join(f"{m} IS NOT NULL" for m in MEASURES)
_ANY_SEVERE = " OR ".join(f"{m} = 2" for m in MEASURES)
# DuckDB's greatest ignores NULL arguments, like Spark's.
OVERALL_SEVERITY_SQL = f"""
SELECT *, CAST(greatest({", ".join(MEASURES)}) AS INTEGER) AS overall_dv_indication,
       CAST(CASE WHEN {_ANY_SEVERE} THEN 1 ELSE 0 END AS INTEGER) AS any_functional_disability
FROM ({DISABILITY_OBSERVATIONS_SQL}) obs
WHERE {_ANY_MEASURE}
"""

LATEST_OBSERVATION_SQL = f"""
WITH scored AS ({OVERALL_SEVERITY_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY person_id
                               ORDER BY event_date DESC NULLS LAST, record_source ASC) AS rn
  FROM scored
)
SELECT person_id, record_source, event_date, {", ".join(MEASURES)},
       overall_dv_indication, any_functional_disability
FROM ranked WHERE rn = 1
"""

_LONG_PARTS = [("hearing", "dv_hearing"), ("seeing", "dv_seeing"), ("walking", "dv_walking"),
               ("remembering", "dv_remembering"), ("washing", "dv_washing"),
               ("communication", "dv_communication"), ("any", "any_functional_disability")]

MEASURES_TO_LONG_SQL = "WITH scored AS (" + OVERALL_SEVERITY_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT person_id, record_source, event_date, '{name}' AS func_disability_type, "
    f"{column} AS func_disability_ind FROM scored WHERE {column} IS NOT NULL"
    for name, column in _LONG_PARTS)

# Spells by self-join: the next row in (date NULLS FIRST, level, source) order is the
# smallest later row; a row with no later row stays open.
OBSERVATION_SPELLS_SQL = f"""
WITH long AS ({MEASURES_TO_LONG_SQL}),
keyed AS (
  SELECT *, row_number() OVER (PARTITION BY person_id, func_disability_type
      ORDER BY event_date ASC NULLS FIRST, func_disability_ind, record_source) AS pos
  FROM long
)
SELECT a.person_id, a.record_source, a.func_disability_type, a.func_disability_ind,
       a.event_date AS startdate,
       CASE WHEN b.pos IS NULL THEN DATE '9999-12-31'
            ELSE CAST(b.event_date - INTERVAL 1 DAY AS DATE) END AS finishdate
FROM keyed a
LEFT JOIN keyed b
  ON a.person_id = b.person_id AND a.func_disability_type = b.func_disability_type
 AND b.pos = a.pos + 1
"""

CONDENSED_SPELLS_SQL = f"""
WITH long AS ({MEASURES_TO_LONG_SQL}),
keyed AS (
  SELECT *, row_number() OVER (PARTITION BY person_id, func_disability_type
      ORDER BY event_date ASC NULLS FIRST, func_disability_ind, record_source) AS pos
  FROM long
),
kept AS (
  SELECT a.*, row_number() OVER (PARTITION BY a.person_id, a.func_disability_type
                                 ORDER BY a.pos) AS kpos
  FROM keyed a
  LEFT JOIN keyed p
    ON a.person_id = p.person_id AND a.func_disability_type = p.func_disability_type
   AND p.pos = a.pos - 1
  WHERE p.pos IS NULL OR p.func_disability_ind <> a.func_disability_ind
     OR p.record_source <> a.record_source
)
SELECT a.person_id, a.record_source, a.func_disability_type, a.func_disability_ind,
       a.event_date AS startdate,
       CASE WHEN b.kpos IS NULL THEN DATE '9999-12-31'
            ELSE CAST(b.event_date - INTERVAL 1 DAY AS DATE) END AS finishdate
FROM kept a
LEFT JOIN kept b
  ON a.person_id = b.person_id AND a.func_disability_type = b.func_disability_type
 AND b.kpos = a.kpos + 1
"""

MEASURE_SPELL_VIEWS_SQL = f"""
SELECT * FROM ({OBSERVATION_SPELLS_SQL}) s WHERE func_disability_type = 'walking'
"""

DISABILITY_SPELLS_BUILD_SQL = OBSERVATION_SPELLS_SQL

_NEED_CODES = {
    "dv_hearing": "1003, 1004", "dv_seeing": "1001, 1002",
    "dv_walking": "1101, 1102, 1103, 1111",
    "dv_remembering": "1201, 1202, 1203, 1208, 1299",
    "dv_washing": "1402, 1403, 1404, 1405", "dv_communication": "1005, 1006, 1801, 1803"}
_NEEDS = ", ".join(f"CASE WHEN n.code IN ({codes}) THEN 2 END AS {m}"
                   for m, codes in _NEED_CODES.items())

SUPPORT_NEEDS_MEASURES_SQL = f"""
WITH dated AS (
  SELECT DISTINCT person_id, assessment_id, client_id,
         CAST(try_strptime(substr(completed_text, 1, 7), '%d%b%y') AS DATE) AS event_date
  FROM needs_assessments
)
SELECT n.person_id, 'SOCRATES' AS record_source, d.event_date, {_NEEDS}
FROM support_needs n
JOIN dated d ON d.person_id = n.person_id AND d.assessment_id = n.assessment_id
            AND d.client_id = n.client_id
"""

# A spell ends the day before the next later date on which its measure is seen; of several
# levels seen on one date the highest holds, from the source that sorts last.
ALL_SOURCE_DISABILITY_BUILD_SQL = f"""
WITH recoded AS (
  {CENSUS_DISABILITY_RECODE_SQL}
  UNION ALL {SURVEY_DISABILITY_RECODE_SQL}
  UNION ALL {CARE_ASSESSMENT_RECODE_SQL}
  UNION ALL SELECT * FROM ({SUPPORT_NEEDS_MEASURES_SQL}) needs
),
obs AS (SELECT person_id, record_source, event_date, {_MAXES} FROM recoded GROUP BY 1, 2, 3),
scored AS (
  SELECT *, CASE WHEN {_ANY_SEVERE} THEN 1 ELSE 0 END AS any_functional_disability
  FROM obs WHERE {_ANY_MEASURE}
),
long AS ({" UNION ALL ".join(
    f"SELECT person_id, record_source, event_date, '{name}' AS func_disability_type, "
    f"{column} AS func_disability_ind FROM scored WHERE {column} IS NOT NULL"
    for name, column in _LONG_PARTS)}),
keyed AS (
  SELECT *, row_number() OVER (PARTITION BY person_id, func_disability_type
      ORDER BY event_date ASC NULLS FIRST, func_disability_ind, record_source) AS pos
  FROM long
)
SELECT a.person_id, a.record_source, a.func_disability_type, a.func_disability_ind,
       a.event_date AS startdate,
       CASE WHEN b.pos IS NULL THEN DATE '9999-12-31'
            ELSE CAST(b.event_date - INTERVAL 1 DAY AS DATE) END AS finishdate
FROM keyed a
LEFT JOIN keyed b
  ON a.person_id = b.person_id AND a.func_disability_type = b.func_disability_type
 AND b.pos = a.pos + 1
WHERE b.pos IS NULL OR a.event_date IS NULL OR b.event_date IS NULL OR b.event_date > a.event_date
"""
