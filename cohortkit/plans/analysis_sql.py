"""Reference SQL (DuckDB dialect) for the analysis dataset and the group comparison."""

from cohortkit.plans.attainment_sql import HIGHEST_LEVEL_SPELLS_SQL
from cohortkit.plans.cohort_sql import ALL_SOURCE_COHORT_BUILD_SQL, TRAILING_EARNINGS_SQL
from cohortkit.plans.disability_sql import ALL_SOURCE_DISABILITY_BUILD_SQL

_MEASURES = {"hearing": "hearing", "seeing": "seeing", "walking": "walking",
             "remembering": "remembering", "washing": "washing",
             "communication": "communication", "any_disability": "any"}
_HELD = "make_date(r.year, 12, 31) BETWEEN x.startdate AND x.finishdate"
_LEVELS = ",\n       ".join(
    f"(SELECT x.func_disability_ind FROM spells x WHERE x.person_id = r.person_id "
    f"AND x.func_disability_type = '{kind}' AND {_HELD}) AS {name}"
    for name, kind in _MEASURES.items())

ANALYSIS_DATASET_BUILD_SQL = f"""
WITH c AS MATERIALIZED ({ALL_SOURCE_COHORT_BUILD_SQL}),
spells AS MATERIALIZED ({ALL_SOURCE_DISABILITY_BUILD_SQL}),
quals AS MATERIALIZED ({HIGHEST_LEVEL_SPELLS_SQL}),
r AS (
  SELECT p.*, y.year FROM people p, (VALUES (2019), (2021)) y(year)
  WHERE EXISTS (SELECT 1 FROM residence_spells s WHERE s.person_id = p.person_id
                AND year(s.start_date) <= y.year AND year(s.end_date) >= y.year)
)
SELECT r.person_id, r.year,
       CASE r.year WHEN 2019 THEN c.status_2019 ELSE c.status_2021 END AS status,
       CASE r.year WHEN 2019 THEN c.status_1_year_2019 ELSE c.status_1_year_2021 END
         AS status_1_year,
       r.year - r.birth_year AS age, r.sex_code, r.eth_grp1, r.eth_grp2, r.eth_grp3, r.eth_grp4,
       r.eth_grp5, r.eth_grp6,
       {_LEVELS},
       (SELECT x.qualification_level FROM quals x WHERE x.person_id = r.person_id AND {_HELD})
         AS qualification_level
FROM r LEFT JOIN c ON c.person_id = r.person_id
"""

_OUTCOMES = ", ".join(list(_MEASURES) + ["qualification_level"])

GROUP_COMPARISON_REPORT_SQL = f"""
WITH d AS MATERIALIZED ({ANALYSIS_DATASET_BUILD_SQL}),
long AS (
  SELECT year, status, CASE WHEN age < 65 THEN 'under 65' ELSE '65+' END AS age_group,
         outcome, level
  FROM (UNPIVOT (SELECT year, status, age, {_OUTCOMES} FROM d WHERE age IS NOT NULL)
        ON {_OUTCOMES} INTO NAME outcome VALUE level)
),
known AS (SELECT year, status, age_group, outcome, count(*) AS n FROM long GROUP BY ALL)
SELECT l.year, l.status, l.age_group, l.outcome, l.level, count(*) AS n_people,
       count(*) / any_value(k.n) AS share
FROM long l
JOIN known k ON k.year = l.year AND k.status IS NOT DISTINCT FROM l.status
            AND k.age_group = l.age_group AND k.outcome = l.outcome
GROUP BY l.year, l.status, l.age_group, l.outcome, l.level
"""

ADJUSTED_COMPARISON_REPORT_SQL = f"""
WITH d AS MATERIALIZED ({ANALYSIS_DATASET_BUILD_SQL}),
long AS (
  SELECT * FROM (UNPIVOT (SELECT person_id, year, status, age, sex_code, {_OUTCOMES} FROM d)
                 ON {_OUTCOMES} INTO NAME outcome VALUE level)
), pairs AS (
  SELECT m.person_id, m.year, m.outcome, m.level AS own, p.level,
         1.0::DOUBLE / count(*) OVER (PARTITION BY m.person_id, m.year, m.outcome) AS share
  FROM long m JOIN long p ON m.year = p.year AND m.outcome = p.outcome AND m.age = p.age
       AND m.sex_code = p.sex_code AND m.status = 1 AND p.status IS NULL
), people AS (
  SELECT year, outcome, own AS level, count(*) AS n
  FROM (SELECT DISTINCT person_id, year, outcome, own FROM pairs) GROUP BY ALL
), expected AS (SELECT year, outcome, level, sum(share) AS n FROM pairs GROUP BY ALL)
SELECT year, outcome, level, coalesce(p.n, 0) AS n_people, coalesce(e.n, 0) AS n_expected
FROM people p FULL JOIN expected e USING (year, outcome, level)
"""

# What each person was paid a month, by the last received return of each employer.
_MONTHLY_PAY = """
SELECT person_id, month, sum(gross_amt) AS pay FROM (
  SELECT person_id, date_trunc('month', period_date)::DATE AS month, gross_amt
  FROM payroll_returns
  QUALIFY row_number() OVER (PARTITION BY person_id, employer_id, date_trunc('month', period_date)
                             ORDER BY received_ts DESC, gross_amt DESC NULLS LAST) = 1
) WHERE gross_amt > 5 GROUP BY ALL
"""

EARNINGS_AFTER_SERVICE_SQL = f"""
WITH pay AS ({_MONTHLY_PAY}),
months AS (SELECT DISTINCT date_trunc('month', period_date)::DATE AS month FROM payroll_returns),
counting AS (
  SELECT p.person_id, m.month, date_diff('month', date_trunc('month', p.last_payment), m.month) AS after
  FROM ({TRAILING_EARNINGS_SQL}) p, months m
  WHERE p.ir_prevemployee = 1 AND EXISTS (
    SELECT 1 FROM residence_spells s WHERE s.person_id = p.person_id
    AND year(s.start_date) <= year(m.month) AND year(s.end_date) >= year(m.month))
)
SELECT after::INT AS months_after, count(*) AS n_people, count(pay) AS n_paid,
       coalesce(sum(pay), 0)::DECIMAL(28, 2) AS total_pay, median(pay::DOUBLE) AS median_pay
FROM counting LEFT JOIN pay USING (person_id, month)
WHERE after >= -12 GROUP BY after
"""

OUTCOME_INDICATORS_BUILD_SQL = f"""
WITH d AS MATERIALIZED ({ANALYSIS_DATASET_BUILD_SQL}),
pay AS (SELECT person_id, year(month) AS year, sum(pay) AS total, count(*) AS months
        FROM ({_MONTHLY_PAY}) GROUP BY ALL),
periods AS (
  SELECT person_id, 'benefit' AS kind, start_date, end_date FROM benefit_payments
  WHERE tier = 1 AND rtrim(serv_code) <> '181'
  UNION ALL SELECT person_id, 'hospital', start_date, end_date FROM occupation_records
  WHERE source = 'hospital'
  UNION ALL SELECT person_id, 'claim', start_date, start_date FROM occupation_records
  WHERE source = 'injury_claim'
), days AS (
  SELECT person_id, year(day) AS year, kind, count(DISTINCT day) AS n FROM (
    SELECT person_id, kind, unnest(generate_series(
      greatest(start_date, DATE '2019-01-01'), least(end_date, DATE '2021-12-31'), INTERVAL 1 DAY)) AS day
    FROM periods WHERE start_date IS NOT NULL AND end_date IS NOT NULL)
  GROUP BY ALL
)
SELECT d.person_id, d.year, d.status, coalesce(p.total, 0)::DECIMAL(28, 2) AS total_pay,
       coalesce(p.months, 0) AS months_paid, coalesce(b.n, 0) AS benefit_days,
       coalesce(h.n, 0) AS hospital_days, coalesce(c.n, 0) AS claim_days
FROM d LEFT JOIN pay p USING (person_id, year)
LEFT JOIN days b ON b.person_id = d.person_id AND b.year = d.year AND b.kind = 'benefit'
LEFT JOIN days h ON h.person_id = d.person_id AND h.year = d.year AND h.kind = 'hospital'
LEFT JOIN days c ON c.person_id = d.person_id AND c.year = d.year AND c.kind = 'claim'
"""
