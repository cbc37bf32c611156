"""Reference SQL (DuckDB dialect) for the coverage report and the cohort profiles.

Built on the linkage and cohort reference SQL, so these check the whole chain.
"""

from cohortkit.plans.attainment_sql import QUARTERLY_HIGHEST_SQL
from cohortkit.plans.cohort_sql import ALL_SOURCE_COHORT_BUILD_SQL, COHORT_BUILD_SQL
from cohortkit.plans.disability_sql import OBSERVATION_SPELLS_SQL
from cohortkit.plans.linkage_sql import LINK_ACCEPT_SQL, ROSTER_LINK_RESOLVE_SQL

RESIDENT_FLAG_SQL = f"""
WITH links AS ({LINK_ACCEPT_SQL})
SELECT l.person_id,
       CASE WHEN EXISTS (SELECT 1 FROM residence_spells r WHERE r.person_id = l.person_id
                         AND year(r.start_date) <= 2021 AND year(r.end_date) >= 2021)
            THEN 1 ELSE 0 END AS res_pop_2021,
       p.spine_ind
FROM links l LEFT JOIN people p ON p.person_id = l.person_id
"""

COHORT_CAPTURE_SQL = f"""
WITH rf AS ({RESIDENT_FLAG_SQL}), c AS ({COHORT_BUILD_SQL})
SELECT rf.person_id, rf.res_pop_2021, rf.spine_ind,
       CASE WHEN c.person_id IS NULL THEN 0 ELSE 1 END AS identified,
       COALESCE(c.status_1_year_2021, 0) AS status_1_year_2021
FROM rf LEFT JOIN c ON c.person_id = rf.person_id
"""

SOURCE_OVERLAP_SQL = f"""
WITH c AS ({COHORT_BUILD_SQL}),
f AS (
  SELECT person_id,
         (occ_any IS NOT NULL)::INT AS o,
         (ind_cen13 IS NOT NULL OR ind_cen18 IS NOT NULL OR ind_hlfs IS NOT NULL)::INT AS i,
         (msd_anypayment IS NOT NULL)::INT AS p,
         (ir_prevemployee IS NOT NULL OR ir_currentemployee IS NOT NULL)::INT AS e
  FROM c
)
SELECT person_id,
  CASE WHEN o + i + p + e >= 3 THEN 'Three or more sources'
       WHEN o = 1 AND i = 1 THEN 'Occupation and industry'
       WHEN o = 1 AND p = 1 THEN 'Occupation and Pensions'
       WHEN o = 1 AND e = 1 THEN 'Occupation and employees'
       WHEN i = 1 AND p = 1 THEN 'Industry and pensions'
       WHEN i = 1 AND e = 1 THEN 'Industry and employee'
       WHEN e = 1 AND p = 1 THEN 'Employee and pensions'
       WHEN o = 1 THEN 'Only occupation' WHEN i = 1 THEN 'Only industry'
       WHEN p = 1 THEN 'Only pensions' WHEN e = 1 THEN 'Only employees'
       ELSE 'Not found' END AS sources
FROM f
"""

POPULATION_FUNNEL_SQL = f"""
SELECT res_pop_2021, 'population definition' AS col1,
       CASE WHEN res_pop_2021 = 1 THEN 'In population'
            WHEN res_pop_2021 = 0 AND spine_ind = 0 THEN 'Not on spine'
            ELSE 'Not in population' END AS val1,
       count(DISTINCT person_id) AS n
FROM ({COHORT_CAPTURE_SQL}) c GROUP BY 1, 2, 3
"""

CAPTURE_CROSSTAB_SQL = f"""
SELECT res_pop_2021, 'identified and status_1_year_2021' AS col1,
       CAST(identified AS VARCHAR) || '-' || CAST(status_1_year_2021 AS VARCHAR) AS val1,
       count(DISTINCT person_id) AS n
FROM ({COHORT_CAPTURE_SQL}) c GROUP BY 1, 2, 3
"""

_DIMENSIONS = [
    ("Source", "r.sources"),
    ("Age", "CASE WHEN 2021 - r.birth_year >= 90 THEN '90+' "
            "ELSE CAST(2021 - r.birth_year AS VARCHAR) END"),
    ("Sex", "r.sex_code"),
    ("European", "CAST(r.eth_grp1 AS VARCHAR)"), ("Maori", "CAST(r.eth_grp2 AS VARCHAR)"),
    ("Pacific", "CAST(r.eth_grp3 AS VARCHAR)"), ("Asian", "CAST(r.eth_grp4 AS VARCHAR)"),
    ("MELAA", "CAST(r.eth_grp5 AS VARCHAR)"), ("Other", "CAST(r.eth_grp6 AS VARCHAR)"),
]

_PER_DIMENSION = "\nUNION ALL\n".join(
    f"SELECT 1 AS res_pop_2021, '{name}' AS col1, {expr} AS val1, "
    f"count(DISTINCT r.person_id) AS n FROM r GROUP BY 1, 2, 3"
    for name, expr in _DIMENSIONS)

DEMOGRAPHIC_PROFILE_SQL = f"""
WITH cap AS ({COHORT_CAPTURE_SQL}), so AS ({SOURCE_OVERLAP_SQL}),
r AS (
  SELECT cap.person_id, s.sources, p.birth_year, p.sex_code, p.eth_grp1, p.eth_grp2, p.eth_grp3,
         p.eth_grp4, p.eth_grp5, p.eth_grp6
  FROM cap LEFT JOIN so s ON s.person_id = cap.person_id
  LEFT JOIN people p ON p.person_id = cap.person_id
  WHERE cap.res_pop_2021 = 1
)
{_PER_DIMENSION}
"""

COVERAGE_REPORT_BUILD_SQL = f"""
SELECT * FROM ({POPULATION_FUNNEL_SQL}) a
UNION
SELECT * FROM ({CAPTURE_CROSSTAB_SQL}) b
UNION
SELECT * FROM ({DEMOGRAPHIC_PROFILE_SQL}) c
"""

COHORT_ATTAINMENT_PROFILE_SQL = f"""
WITH q AS ({QUARTERLY_HIGHEST_SQL}), c AS ({COHORT_BUILD_SQL})
SELECT q.quarter,
       CASE WHEN EXISTS (SELECT 1 FROM c WHERE c.person_id = q.person_id
                         AND c.status_1_year_2021 = 1) THEN 1 ELSE 0 END AS in_cohort,
       q.qualification_level, count(DISTINCT q.person_id) AS n_people
FROM q GROUP BY 1, 2, 3
"""

COHORT_DISABILITY_PREVALENCE_SQL = f"""
WITH s AS ({OBSERVATION_SPELLS_SQL}), c AS ({COHORT_BUILD_SQL})
SELECT s.func_disability_type, s.func_disability_ind, count(DISTINCT s.person_id) AS n_people
FROM s
WHERE s.startdate <= DATE '2019-12-31' AND s.finishdate >= DATE '2019-12-31'
  AND s.person_id IN (SELECT person_id FROM c WHERE status_2019 = 1)
GROUP BY 1, 2
"""

ROSTER_BRANCH_CAPTURE_SQL = f"""
WITH r AS ({ROSTER_LINK_RESOLVE_SQL}), c AS ({COHORT_BUILD_SQL}),
a AS (
  SELECT coalesce(person_health, person_welfare, person_nbr) AS person_id,
         upper(trim(branch)) AS branch
  FROM r
  WHERE n_distinct_persons = 1
    AND (bad_id_flag = 0 OR (n_failures_to_link = 0 AND n_agency_ids = 3))
)
SELECT a.branch, count(DISTINCT a.person_id) AS n_linked,
       count(DISTINCT CASE WHEN c.person_id IS NOT NULL THEN a.person_id END) AS n_identified
FROM a LEFT JOIN c ON c.person_id = a.person_id
GROUP BY a.branch
"""

COHORT_RESIDENCE_FUNNEL_SQL = f"""
WITH c AS ({COHORT_BUILD_SQL}),
f AS (
  SELECT c.person_id,
         CASE WHEN EXISTS (SELECT 1 FROM residence_spells r WHERE r.person_id = c.person_id
                           AND year(r.start_date) <= 2021 AND year(r.end_date) >= 2021)
              THEN 1 ELSE 0 END AS res_pop_2021,
         p.spine_ind
  FROM c LEFT JOIN people p ON p.person_id = c.person_id
)
SELECT res_pop_2021, 'population definition' AS col1,
       CASE WHEN res_pop_2021 = 1 THEN 'In population'
            WHEN res_pop_2021 = 0 AND spine_ind = 0 THEN 'Not on spine'
            ELSE 'Not in population' END AS val1,
       count(DISTINCT person_id) AS n
FROM f GROUP BY 1, 2, 3
"""

_SIGNALS = ("occ_cen13, occ_cen18, occ_hlfs, occ_gss, occ_acc, occ_immig, occ_journey, occ_birth, "
            "occ_marriage, occ_civil, occ_death, occ_hospital, ind_cen13, ind_cen18, ind_hlfs, "
            "msd_pension, msd_supplementary, msd_lumpsum, ir_prevemployee, ir_currentemployee")

SOURCE_CONTRIBUTION_SQL = f"""
WITH members AS MATERIALIZED ({ALL_SOURCE_COHORT_BUILD_SQL}),
hits AS (
  SELECT person_id, signal FROM (UNPIVOT members ON {_SIGNALS} INTO NAME signal VALUE hit)
  WHERE hit = 1
),
alone AS (SELECT person_id FROM hits GROUP BY 1 HAVING count(*) = 1),
linked AS (SELECT DISTINCT person_id FROM ({LINK_ACCEPT_SQL}) l)
SELECT s.signal, count(h.person_id) AS n_people, count(a.person_id) AS n_only,
       count(l.person_id) AS n_roster,
       count(CASE WHEN a.person_id IS NOT NULL THEN l.person_id END) AS n_roster_only
FROM (SELECT unnest(string_split('{_SIGNALS}', ', ')) AS signal) s
LEFT JOIN hits h ON h.signal = s.signal
LEFT JOIN alone a ON a.person_id = h.person_id
LEFT JOIN linked l ON l.person_id = h.person_id
GROUP BY s.signal
"""
