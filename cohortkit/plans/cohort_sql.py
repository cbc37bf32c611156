"""Reference SQL (DuckDB dialect) for the cohort queries.

The cohort is written here the plain way: per-source aggregates left-joined to the
population, against which the single-aggregation DataFrame version is checked.
"""

D6 = "'441111', '139211', '139111', '111212'"
EMPLOYER = "4400000001"

CODED_EVIDENCE_SQL = f"""
SELECT person_id,
       CASE collection WHEN 'CEN2013' THEN 'CEN13' WHEN 'CEN2018' THEN 'CEN18' ELSE 'GSS18' END AS source,
       occupation_code AS occ_code,
       CASE WHEN collection IN ('CEN2013', 'CEN2018') THEN industry_code END AS ind_code,
       ref_date AS start_date, ref_date AS end_date,
       CASE WHEN rtrim(occupation_code) IN ({D6}) THEN 1 ELSE 0 END AS occ_service,
       CASE WHEN collection = 'GSS' THEN NULL
            WHEN rtrim(industry_code) = 'O760000' THEN 1 ELSE 0 END AS ind_defence,
       CAST(NULL AS INTEGER) AS ex_service
FROM survey_returns
WHERE (collection IN ('CEN2013', 'CEN2018')
       AND (rtrim(occupation_code) IN ({D6}) OR rtrim(industry_code) = 'O760000'))
   OR (collection = 'GSS' AND rtrim(occupation_code) IN ({D6}))
"""

LABOUR_SURVEY_ERA_EVIDENCE_SQL = f"""
WITH h AS (
  SELECT *, year(ref_date) AS y,
         CASE WHEN (year(ref_date) < 2009 AND rtrim(occupation_code_old) = '011')
                OR (ref_date > DATE '2016-04-01' AND rtrim(occupation_code) IN ({D6}))
              THEN 1 ELSE 0 END AS occ_f,
         CASE WHEN (year(ref_date) < 2009 AND rtrim(industry_code_old) = 'M820')
                OR (year(ref_date) >= 2009 AND rtrim(industry_code) = 'O760000')
              THEN 1 ELSE 0 END AS ind_f
  FROM survey_returns WHERE collection = 'HLFS' AND ref_date IS NOT NULL
)
SELECT person_id, 'HLFS' AS source,
       CASE WHEN y < 2009 THEN occupation_code_old ELSE occupation_code END AS occ_code,
       CASE WHEN y < 2009 THEN industry_code_old ELSE industry_code END AS ind_code,
       ref_date AS start_date, ref_date AS end_date,
       CASE WHEN y < 2009 THEN 'NZSCO 1999 3-digit'
            WHEN ref_date < DATE '2016-04-01' THEN 'ANZSCO 2006 3-digit'
            ELSE 'ANZSCO 2006 6-digit' END AS occ_standard,
       CASE WHEN y < 2009 THEN 'ANZSIC 1996' ELSE 'ANZSIC 2006' END AS ind_standard,
       occ_f AS occ_service, ind_f AS ind_defence, CAST(NULL AS INTEGER) AS ex_service
FROM h WHERE occ_f = 1 OR ind_f = 1
"""

_MONTHLY = ("reg_kind IN ('birth', 'death') AND event_year IS NOT NULL "
            "AND event_month BETWEEN 1 AND 12")

REGISTRATION_ROLES_SQL = f"""
WITH r AS (
  SELECT *,
    CASE WHEN {_MONTHLY} THEN make_date(event_year, event_month, 1)
         WHEN reg_kind IN ('marriage', 'civil_union') THEN event_date END AS sd,
    CASE WHEN {_MONTHLY} THEN last_day(make_date(event_year, event_month, 1))
         WHEN reg_kind IN ('marriage', 'civil_union') THEN event_date END AS ed
  FROM registrations
)
SELECT registration_id, reg_kind, 'subject' AS role, subject_id AS person_id,
       subject_occupation_text AS occupation_text, sd AS start_date, ed AS end_date
FROM r WHERE subject_id IS NOT NULL AND subject_occupation_text IS NOT NULL
UNION ALL
SELECT registration_id, reg_kind, 'party1', party1_id, party1_occupation_text, sd, ed
FROM r WHERE party1_id IS NOT NULL AND party1_occupation_text IS NOT NULL
UNION ALL
SELECT registration_id, reg_kind, 'party2', party2_id, party2_occupation_text, sd, ed
FROM r WHERE party2_id IS NOT NULL AND party2_occupation_text IS NOT NULL
"""

REGISTRATION_TEXT_EVIDENCE_SQL = f"""
WITH roles AS ({REGISTRATION_ROLES_SQL})
SELECT r.person_id,
       CASE r.reg_kind WHEN 'birth' THEN 'BIR' WHEN 'marriage' THEN 'MAR'
                       WHEN 'civil_union' THEN 'CIV' WHEN 'death' THEN 'DEA' END AS source,
       r.occupation_text AS occ_code, CAST(NULL AS VARCHAR) AS ind_code,
       r.start_date, r.end_date, 1 AS occ_service, CAST(NULL AS INTEGER) AS ind_defence,
       l.ex_service
FROM roles r
JOIN occupation_lookup l ON upper(rtrim(r.occupation_text)) = upper(rtrim(l.occ_text_raw))
WHERE l.service_related = 1
"""

_ERA_NO_STANDARDS = f"""
SELECT person_id, source, occ_code, ind_code, start_date, end_date, occ_service, ind_defence,
       ex_service FROM ({LABOUR_SURVEY_ERA_EVIDENCE_SQL}) e
"""

EVIDENCE_STACK_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({part}) p" for part in
    (CODED_EVIDENCE_SQL, _ERA_NO_STANDARDS, REGISTRATION_TEXT_EVIDENCE_SQL))

TEXT_CODE_PROFILE_SQL = f"""
WITH roles AS ({REGISTRATION_ROLES_SQL}),
hits AS (
  SELECT occupation_text, count(DISTINCT person_id) AS n_people FROM roles
  WHERE contains(upper(occupation_text), 'ARMY') GROUP BY 1
)
SELECT h.occupation_text, h.n_people,
       CASE WHEN EXISTS (SELECT 1 FROM occupation_lookup l WHERE l.service_related = 1
                         AND upper(rtrim(l.occ_text_raw)) = upper(rtrim(h.occupation_text)))
            THEN 1 ELSE 0 END AS in_lookup
FROM hits h
"""

UNCODED_OCCUPATION_TEXTS_SQL = f"""
WITH roles AS ({REGISTRATION_ROLES_SQL}),
f AS (SELECT upper(rtrim(occupation_text)) AS form, person_id FROM roles)
SELECT form AS occupation_text, count(DISTINCT person_id) AS n_people, count(*) AS n_roles
FROM f
WHERE trim(form) <> ''
  AND form NOT IN (SELECT upper(rtrim(occ_text_raw)) FROM occupation_lookup
                   WHERE occ_text_raw IS NOT NULL)
GROUP BY form
"""

TEXT_VERSUS_CODE_OVERLAP_SQL = f"""
WITH ev AS ({EVIDENCE_STACK_SQL}),
p AS (
  SELECT person_id,
         MAX(CASE WHEN source IN ('CEN13', 'CEN18', 'GSS18', 'HLFS') AND occ_service = 1
                  THEN 1 ELSE 0 END) AS by_code,
         MAX(CASE WHEN source IN ('BIR', 'MAR', 'CIV', 'DEA') THEN 1 ELSE 0 END) AS by_text
  FROM ev GROUP BY 1
)
SELECT by_code, by_text, count(*) AS n_people FROM p WHERE by_code = 1 OR by_text = 1
GROUP BY 1, 2
"""

MODAL_EMPLOYER_SQL = f"""
WITH seed AS (SELECT DISTINCT person_id FROM ({CODED_EVIDENCE_SQL}) c
              WHERE source = 'CEN18' AND occ_service = 1),
counts AS (
  SELECT p.employer_id, count(DISTINCT p.person_id) AS n_people
  FROM payroll_returns p JOIN seed s ON p.person_id = s.person_id
  WHERE p.period_date = DATE '2018-03-31' GROUP BY 1
)
SELECT employer_id, n_people FROM counts ORDER BY n_people DESC, employer_id LIMIT 1
"""

_QUALIFYING = f"SELECT * FROM payroll_returns WHERE employer_id = {EMPLOYER} AND gross_amt > 5.00"

EMPLOYMENT_SPAN_SQL = f"""
SELECT person_id, min(period_date) AS first_payment, max(period_date) AS last_payment
FROM ({_QUALIFYING}) q GROUP BY 1
"""

TRAILING_EARNINGS_SQL = f"""
WITH q AS ({_QUALIFYING}), span AS ({EMPLOYMENT_SPAN_SQL})
SELECT s.person_id, s.first_payment, s.last_payment,
       CAST(sum(q.gross_amt) AS DECIMAL(28, 2)) AS earnings_last12months,
       CASE WHEN s.last_payment < DATE '2021-05-01' THEN 1 ELSE 0 END AS ir_prevemployee,
       CASE WHEN s.last_payment >= DATE '2021-05-01' THEN 1 ELSE 0 END AS ir_currentemployee
FROM span s
JOIN q ON q.person_id = s.person_id
      AND q.period_date >= CAST(s.last_payment - INTERVAL 1 YEAR AS DATE)
      AND q.period_date <= s.last_payment
GROUP BY s.person_id, s.first_payment, s.last_payment
"""

PERIOD_ACTIVITY_SQL = f"""
SELECT person_id,
       MAX(CASE WHEN period_date BETWEEN DATE '2019-01-01' AND DATE '2019-12-31' THEN 1 END) AS employee2019,
       MAX(CASE WHEN period_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31' THEN 1 END) AS employee2021
FROM ({_QUALIFYING}) q GROUP BY 1
"""

BENEFIT_LEDGER_SQL = """
SELECT person_id, tier AS tier_payment, serv_code, start_date, end_date, period_days AS length,
       CAST(period_days * daily_amt AS DECIMAL(18, 2)) AS total_payment
FROM benefit_payments WHERE tier = 1 AND rtrim(serv_code) IN ('181')
UNION ALL
SELECT person_id, tier, serv_code, start_date, end_date, period_days,
       CAST(period_days * daily_amt AS DECIMAL(18, 2))
FROM benefit_payments WHERE tier = 2 AND rtrim(serv_code) IN ('202', '208', '209', '210', '271')
UNION ALL
SELECT person_id, tier, serv_code, app_date, decision_date,
       CAST(date_diff('day', app_date, decision_date) AS INTEGER), lump_amt
FROM benefit_payments
WHERE tier = 3 AND rtrim(serv_code) IN ('250', '260', '263', '270', '271', '272')
"""

BENEFIT_SUMMARY_SQL = f"""
SELECT person_id,
       MAX(CASE WHEN tier_payment = 1 THEN 1 ELSE 0 END) AS msd_pension,
       MIN(CASE WHEN tier_payment = 1 THEN start_date END) AS first_t1,
       MAX(CASE WHEN tier_payment = 2 THEN 1 ELSE 0 END) AS msd_supplementary,
       MIN(CASE WHEN tier_payment = 2 THEN start_date END) AS first_t2,
       MAX(CASE WHEN tier_payment = 3 THEN 1 ELSE 0 END) AS msd_lumpsum,
       MIN(CASE WHEN tier_payment = 3 THEN start_date END) AS first_t3,
       1 AS msd_anypayment
FROM ({BENEFIT_LEDGER_SQL}) l GROUP BY person_id
"""

BENEFIT_SPANS_SQL = f"""
SELECT person_id, serv_code, min(start_date) AS earliest_receipt, max(end_date) AS latest_receipt
FROM ({BENEFIT_LEDGER_SQL}) l GROUP BY 1, 2
"""

POPULATION_UNION_SQL = f"""
SELECT DISTINCT person_id FROM (
  SELECT person_id FROM ({EVIDENCE_STACK_SQL}) e
  UNION ALL SELECT person_id FROM ({EMPLOYMENT_SPAN_SQL}) s
  UNION ALL SELECT person_id FROM ({BENEFIT_SUMMARY_SQL}) b
) u
"""

_SOURCE_FLAGS = [("occ_cen13", "CEN13", "occ_service"), ("occ_cen18", "CEN18", "occ_service"),
                 ("occ_hlfs", "HLFS", "occ_service"), ("occ_gss", "GSS18", "occ_service"),
                 ("occ_birth", "BIR", "occ_service"), ("occ_marriage", "MAR", "occ_service"),
                 ("occ_civil", "CIV", "occ_service"), ("occ_death", "DEA", "occ_service")]
_EV_FLAGS = ",\n         ".join(
    [f"MAX(CASE WHEN source = '{s}' THEN {f} END) AS {c}" for c, s, f in _SOURCE_FLAGS]
    + ["MAX(occ_service) AS occ_any"]
    + [f"MAX(CASE WHEN source = '{s}' THEN ind_defence END) AS ind_{s.lower()}"
       for s in ("CEN13", "CEN18", "HLFS")])

EVIDENCE_MATRIX_SQL = f"""
WITH pop AS ({POPULATION_UNION_SQL}),
ef AS (SELECT person_id, {_EV_FLAGS} FROM ({EVIDENCE_STACK_SQL}) ev GROUP BY person_id),
bs AS ({BENEFIT_SUMMARY_SQL}),
te AS ({TRAILING_EARNINGS_SQL}),
pa AS ({PERIOD_ACTIVITY_SQL})
SELECT pop.person_id, ef.occ_cen13, ef.occ_cen18, ef.occ_hlfs, ef.occ_gss, ef.occ_birth,
       ef.occ_marriage, ef.occ_civil, ef.occ_death, ef.occ_any, ef.ind_cen13, ef.ind_cen18,
       ef.ind_hlfs, bs.msd_pension, bs.first_t1, bs.msd_supplementary, bs.first_t2,
       bs.msd_lumpsum, bs.first_t3, bs.msd_anypayment, te.ir_prevemployee,
       te.ir_currentemployee, pa.employee2019, pa.employee2021
FROM pop
LEFT JOIN ef ON ef.person_id = pop.person_id
LEFT JOIN bs ON bs.person_id = pop.person_id
LEFT JOIN te ON te.person_id = pop.person_id
LEFT JOIN pa ON pa.person_id = pop.person_id
"""

STATUS_AT_CUTOFF_SQL = f"""
WITH pop AS ({POPULATION_UNION_SQL}), span AS ({EMPLOYMENT_SPAN_SQL})
SELECT pop.person_id,
       CASE WHEN span.last_payment >= DATE '2019-01-01' THEN 0 ELSE 1 END AS status_2019,
       CASE WHEN span.last_payment >= DATE '2018-01-01' THEN 0 ELSE 1 END AS status_1_year_2019,
       CASE WHEN span.last_payment >= DATE '2021-01-01' THEN 0 ELSE 1 END AS status_2021,
       CASE WHEN span.last_payment >= DATE '2020-01-01' THEN 0 ELSE 1 END AS status_1_year_2021
FROM pop LEFT JOIN span ON span.person_id = pop.person_id
"""

COHORT_BUILD_SQL = f"""
SELECT m.*, s.status_2019, s.status_1_year_2019, s.status_2021, s.status_1_year_2021
FROM ({EVIDENCE_MATRIX_SQL}) m JOIN ({STATUS_AT_CUTOFF_SQL}) s ON s.person_id = m.person_id
"""

LOOKUP_INTAKE_SQL = """
WITH k AS (
  SELECT *, count(*) OVER (PARTITION BY upper(rtrim(occ_text_raw))) AS n FROM occupation_lookup
)
SELECT occ_text_raw, service_related, ex_service FROM k
WHERE occ_text_raw IS NOT NULL AND trim(occ_text_raw) <> '' AND service_related IN (0, 1)
  AND (ex_service IS NULL OR ex_service IN (0, 1)) AND n = 1
"""

COHORT_BENEFIT_TIMELINE_SQL = f"""
SELECT b.person_id, s.last_payment,
       b.first_t1, CAST(date_diff('day', s.last_payment, b.first_t1) AS INTEGER) AS days_to_t1,
       b.first_t2, CAST(date_diff('day', s.last_payment, b.first_t2) AS INTEGER) AS days_to_t2,
       b.first_t3, CAST(date_diff('day', s.last_payment, b.first_t3) AS INTEGER) AS days_to_t3
FROM ({BENEFIT_SUMMARY_SQL}) b JOIN ({EMPLOYMENT_SPAN_SQL}) s ON s.person_id = b.person_id
"""

_STATED_COLUMNS = """CAST(NULL AS VARCHAR) AS ind_code, {start} AS start_date, {end} AS end_date,
       1 AS occ_service, CAST(NULL AS INTEGER) AS ind_defence"""
_NO_EX_SERVICE = "CAST(NULL AS INTEGER) AS ex_service"

CLAIM_TEXT_EVIDENCE_SQL = f"""
SELECT person_id, 'ACC' AS source, '51551' AS occ_code,
       {_STATED_COLUMNS.format(start="start_date", end="start_date")}, {_NO_EX_SERVICE}
FROM occupation_records
WHERE source = 'injury_claim' AND upper(rtrim(occupation_text)) = 'ARMED FORCES'
"""

JOURNEY_LENGTH_EVIDENCE_SQL = f"""
SELECT person_id, 'Cust' AS source, occupation_code AS occ_code,
       {_STATED_COLUMNS.format(start="start_date", end="start_date")}, {_NO_EX_SERVICE},
       CASE length(rtrim(occupation_code)) WHEN 4 THEN 'ANZSCO 2006 4-digit'
            ELSE 'ANZSCO 2006 6-digit' END AS occ_standard
FROM occupation_records
WHERE source = 'journey' AND rtrim(occupation_code) IN ('1392', '4411', {D6})
"""

VISA_SCHEME_EVIDENCE_SQL = f"""
SELECT DISTINCT o.person_id, 'IMMIG' AS source, o.occupation_code AS occ_code,
       {_STATED_COLUMNS.format(start="d.decision_date", end="d.decision_date")}, {_NO_EX_SERVICE}
FROM occupation_records o
JOIN visa_decisions d ON d.person_id = o.person_id AND d.application_id = o.application_id
WHERE o.source = 'visa' AND ((o.scheme = 0 AND rtrim(o.occupation_code) = '51551')
                             OR (o.scheme = 1 AND rtrim(o.occupation_code) IN ({D6})))
"""

HOSPITAL_CODE_OR_TEXT_EVIDENCE_SQL = f"""
WITH h AS (
  SELECT r.*, l.ex_service, l.occ_text_raw IS NOT NULL AS by_text,
         COALESCE(rtrim(r.occupation_code) IN ('0111', '5155', {D6}), false) AS by_code
  FROM occupation_records r
  LEFT JOIN occupation_lookup l ON l.service_related = 1
       AND upper(rtrim(l.occ_text_raw)) = upper(rtrim(r.occupation_text))
  WHERE r.source = 'hospital'
)
SELECT person_id, 'HOSP' AS source,
       CASE WHEN by_code THEN occupation_code ELSE occupation_text END AS occ_code,
       {_STATED_COLUMNS.format(start="start_date", end="end_date")}, ex_service
FROM h WHERE by_code OR by_text
"""

# Cohort members keep their values; people known only from administrative records join with
# no other signal, so they count as never paid by defence.
ALL_SOURCE_COHORT_BUILD_SQL = f"""
WITH c AS ({COHORT_BUILD_SQL}),
a AS (
  SELECT person_id, max(acc) AS occ_acc, max(immig) AS occ_immig, max(journey) AS occ_journey,
         max(hospital) AS occ_hospital
  FROM (SELECT person_id, 1 AS acc, NULL AS immig, NULL AS journey, NULL AS hospital
        FROM ({CLAIM_TEXT_EVIDENCE_SQL}) e1
        UNION ALL SELECT person_id, NULL, 1, NULL, NULL FROM ({VISA_SCHEME_EVIDENCE_SQL}) e2
        UNION ALL SELECT person_id, NULL, NULL, 1, NULL FROM ({JOURNEY_LENGTH_EVIDENCE_SQL}) e3
        UNION ALL SELECT person_id, NULL, NULL, NULL, 1
        FROM ({HOSPITAL_CODE_OR_TEXT_EVIDENCE_SQL}) e4) u
  GROUP BY person_id
)
SELECT c.* REPLACE (
         COALESCE(c.person_id, a.person_id) AS person_id,
         CASE WHEN a.person_id IS NOT NULL THEN 1 ELSE c.occ_any END AS occ_any,
         COALESCE(c.status_2019, 1) AS status_2019,
         COALESCE(c.status_1_year_2019, 1) AS status_1_year_2019,
         COALESCE(c.status_2021, 1) AS status_2021,
         COALESCE(c.status_1_year_2021, 1) AS status_1_year_2021),
       a.occ_acc, a.occ_immig, a.occ_journey, a.occ_hospital
FROM c FULL JOIN a ON a.person_id = c.person_id
"""

TEXT_MATCH_SENSITIVITY_SQL = f"""
WITH found AS (
  SELECT e.person_id, e.source, EXISTS (
    SELECT 1 FROM occupation_lookup l WHERE l.service_related = 1 AND l.occ_text_raw = e.occ_code
  ) AS exact
  FROM ({REGISTRATION_TEXT_EVIDENCE_SQL}) e
), kept AS (
  SELECT person_id FROM found WHERE exact
  UNION SELECT person_id FROM ({EVIDENCE_STACK_SQL}) WHERE source NOT IN ('BIR', 'MAR', 'CIV', 'DEA')
  UNION SELECT person_id FROM ({EMPLOYMENT_SPAN_SQL})
  UNION SELECT person_id FROM ({BENEFIT_SUMMARY_SQL})
)
SELECT s.source, count(DISTINCT f.person_id) AS n_people,
       count(DISTINCT f.person_id) FILTER (f.exact) AS n_exact,
       count(DISTINCT f.person_id) FILTER (f.person_id NOT IN (SELECT person_id FROM kept)) AS n_lost
FROM (VALUES ('BIR'), ('MAR'), ('CIV'), ('DEA')) s(source) LEFT JOIN found f ON f.source = s.source
GROUP BY s.source
"""
