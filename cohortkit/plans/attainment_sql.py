"""Reference SQL (DuckDB dialect) for the qualification queries.

Written independently of the DataFrame versions: a running-maximum window for the
highest-level spells and joins for the quarter tie-breaks.
"""

_LOCAL_CODES = ", ".join(f"'{n:02d}'" for n in range(1, 11))

CENSUS_AWARDS_SQL = f"""
SELECT person_id, CAST(NULL AS INTEGER) AS provider_code,
       CASE collection WHEN 'CEN2013' THEN DATE '2013-03-05' ELSE DATE '2018-03-06' END AS event_date,
       CAST(CASE WHEN rtrim(highest_qual_code) = '11' THEN -1
                 ELSE CAST(rtrim(highest_qual_code) AS INTEGER) END AS INTEGER) AS qualification_level,
       CASE collection WHEN 'CEN2013' THEN 'cen2013' ELSE 'cen2018' END AS source
FROM survey_returns
WHERE collection IN ('CEN2013', 'CEN2018')
  AND rtrim(highest_qual_code) IN ({_LOCAL_CODES}, '11')
"""

YEARLY_AWARDS_SQL = """
SELECT person_id, CAST(provider_code AS INTEGER) AS provider_code,
       make_date(year_nbr, 12, 1) AS event_date, level_code AS qualification_level,
       CASE source WHEN 'secondary' THEN 'second' ELSE 'tertiary' END AS source
FROM education_records
WHERE source IN ('secondary', 'tertiary') AND level_code BETWEEN 1 AND 10
"""

LEAVER_AWARDS_SQL = """
SELECT person_id, CAST(provider_code AS INTEGER) AS provider_code,
       make_date(year_nbr, 12, 1) AS event_date,
       CASE WHEN highest_attain_code IN (13, 14, 15, 16, 17, 60, 70, 80, 90) THEN 1
            WHEN highest_attain_code IN (4, 24, 25, 26, 27, 61, 71, 81, 91) THEN 2
            WHEN highest_attain_code IN (33, 34, 35, 36, 37, 40, 62, 72, 82, 92) THEN 3
            WHEN highest_attain_code = 43 THEN 4 END AS qualification_level,
       'leavers' AS source
FROM education_records
WHERE source = 'leavers' AND eligibility_code = 'DOMESTIC' AND leaving_yr_lvl BETWEEN 12 AND 16
  AND highest_attain_code IN (13, 14, 15, 16, 17, 60, 70, 80, 90, 4, 24, 25, 26, 27, 61, 71, 81,
                              91, 33, 34, 35, 36, 37, 40, 62, 72, 82, 92, 43)
"""

COUNTER_AWARDS_SQL = "\nUNION ALL\n".join(
    f"SELECT person_id, CAST(provider_code AS INTEGER) AS provider_code, end_date AS event_date, "
    f"{j} AS qualification_level, 'industry' AS source FROM education_records "
    f"WHERE source = 'industry' AND end_date IS NOT NULL AND level{j}_awarded > 0"
    for j in range(1, 9))

AWARD_HISTORY_BUILD_SQL = (f"{CENSUS_AWARDS_SQL}\nUNION ALL\n{YEARLY_AWARDS_SQL}\nUNION ALL\n"
                           f"{LEAVER_AWARDS_SQL}\nUNION ALL\n{COUNTER_AWARDS_SQL}")

HIGHEST_LEVEL_SPELLS_SQL = f"""
WITH awards AS ({AWARD_HISTORY_BUILD_SQL}),
daily AS (
  SELECT person_id, event_date, max(qualification_level) AS lvl FROM awards
  WHERE event_date IS NOT NULL AND qualification_level IS NOT NULL GROUP BY 1, 2
),
marked AS (
  SELECT *, max(lvl) OVER (PARTITION BY person_id ORDER BY event_date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM daily
),
kept AS (SELECT * FROM marked WHERE prev IS NULL OR lvl > prev)
SELECT person_id, lvl AS qualification_level, event_date AS startdate,
       COALESCE(CAST(lead(event_date) OVER (PARTITION BY person_id ORDER BY event_date)
                     - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS finishdate
FROM kept
"""

QUARTERS_SQL = """
SELECT CAST(q AS DATE) AS quarter FROM (SELECT unnest([
  DATE '2020-07-01', DATE '2020-10-01', DATE '2021-01-01', DATE '2021-04-01', DATE '2021-07-01',
  DATE '2021-10-01', DATE '2022-01-01', DATE '2022-04-01', DATE '2022-07-01']) AS q)
"""

QUARTERLY_HIGHEST_SQL = f"""
WITH awards AS ({AWARD_HISTORY_BUILD_SQL}),
quarters AS ({QUARTERS_SQL}),
held AS (
  SELECT a.*, q.quarter FROM awards a
  JOIN quarters q ON a.event_date <= CAST(q.quarter + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE)
  WHERE a.event_date IS NOT NULL AND a.qualification_level IS NOT NULL
),
top AS (SELECT person_id, quarter, max(qualification_level) AS lvl FROM held GROUP BY 1, 2),
earliest AS (
  SELECT h.person_id, h.quarter, t.lvl, min(h.event_date) AS d
  FROM held h JOIN top t ON h.person_id = t.person_id AND h.quarter = t.quarter
  WHERE h.qualification_level = t.lvl GROUP BY 1, 2, 3
)
SELECT e.person_id, e.quarter, e.lvl AS qualification_level, min(h.provider_code) AS provider_code
FROM earliest e JOIN held h
  ON h.person_id = e.person_id AND h.quarter = e.quarter AND h.qualification_level = e.lvl
 AND h.event_date = e.d
GROUP BY 1, 2, 3
"""

LEVEL_BANDS_SQL = f"""
SELECT person_id, quarter,
       CAST(CASE WHEN qualification_level BETWEEN 1 AND 3 THEN 1 ELSE 0 END AS SMALLINT) AS qual_level__1_3,
       CAST(CASE WHEN qualification_level BETWEEN 4 AND 6 THEN 1 ELSE 0 END AS SMALLINT) AS qual_level__4_6,
       CAST(CASE WHEN qualification_level BETWEEN 7 AND 10 THEN 1 ELSE 0 END AS SMALLINT) AS qual_level__7_10
FROM ({QUARTERLY_HIGHEST_SQL}) qh
"""

PROVIDER_ENTITIES_SQL = f"""
SELECT DISTINCT person_id, provider_code AS entity_1, quarter FROM ({QUARTERLY_HIGHEST_SQL}) qh
"""

QUALIFICATION_PANEL_BUILD_SQL = f"""
WITH quarters AS ({QUARTERS_SQL}), bands AS ({LEVEL_BANDS_SQL})
SELECT p.person_id, q.quarter, b.qual_level__1_3, b.qual_level__4_6, b.qual_level__7_10
FROM people p CROSS JOIN quarters q
LEFT JOIN bands b ON b.person_id = p.person_id AND b.quarter = q.quarter
"""

