"""Reference SQL (DuckDB dialect) for the roster linkage queries.

Agreement checks are written here by pairing every match, and partner counts by
correlated subqueries, as independent checks of the aggregation-based versions.
"""

DEDUP = "SELECT DISTINCT health_id, welfare_id, welfare_nbr, branch, intake_year FROM service_roster"

ROSTER_DUPLICATE_AUDIT_SQL = f"""
SELECT 'Count of rows' AS kind, count(*) AS n FROM service_roster
UNION ALL
SELECT 'Count of distinct rows', count(*) FROM ({DEDUP}) d
"""

ROSTER_DUPLICATE_ROWS_SQL = """
SELECT health_id, welfare_id, welfare_nbr, branch, intake_year, n FROM (
  SELECT *, count(*) OVER (PARTITION BY health_id, welfare_id, welfare_nbr) AS n
  FROM service_roster) r
WHERE n > 1
"""

ROSTER_ID_COMPLETENESS_SQL = f"""
WITH d AS ({DEDUP}),
labels AS (SELECT * FROM (VALUES
  ('Rows identified only by welfare_nbr', false, false, true),
  ('Rows identified only by welfare_id', false, true, false),
  ('Rows identified only by health_id', true, false, false),
  ('Rows identified by welfare_nbr and welfare_id', false, true, true),
  ('Rows identified by welfare_nbr and health_id', true, false, true),
  ('Rows identified by welfare_id and health_id', true, true, false),
  ('Rows identified by all three', true, true, true)) t(group_label, h, w, n))
SELECT l.group_label,
       (SELECT count(*) FROM d WHERE (d.health_id IS NOT NULL) = l.h
          AND (d.welfare_id IS NOT NULL) = l.w AND (d.welfare_nbr IS NOT NULL) = l.n) AS n
FROM labels l
"""

ROSTER_ID_CONFLICTS_SQL = f"""
WITH d AS ({DEDUP})
SELECT 'health_id' AS id_column, health_id AS id_value, count(DISTINCT welfare_id) AS n_first,
       count(DISTINCT welfare_nbr) AS n_second
FROM d WHERE health_id IS NOT NULL GROUP BY health_id
HAVING count(DISTINCT welfare_id) > 1 OR count(DISTINCT welfare_nbr) > 1
UNION ALL
SELECT 'welfare_id', welfare_id, count(DISTINCT health_id), count(DISTINCT welfare_nbr)
FROM d WHERE welfare_id IS NOT NULL GROUP BY welfare_id
HAVING count(DISTINCT health_id) > 1 OR count(DISTINCT welfare_nbr) > 1
UNION ALL
SELECT 'welfare_nbr', welfare_nbr, count(DISTINCT health_id), count(DISTINCT welfare_id)
FROM d WHERE welfare_nbr IS NOT NULL GROUP BY welfare_nbr
HAVING count(DISTINCT health_id) > 1 OR count(DISTINCT welfare_id) > 1
"""


def _partners(shared: str, other: str, name: str) -> str:
    return (f"CAST((SELECT count(DISTINCT x.{other}) FROM d x WHERE x.{shared} = d.{shared}) "
            f"AS INTEGER) AS {name}")


ROSTER_CONFLICT_FLAGS_SQL = f"""
WITH d AS ({DEDUP}),
c AS (
  SELECT d.*,
    {_partners("welfare_id", "health_id", "welfare_to_health")},
    {_partners("welfare_id", "welfare_nbr", "welfare_to_nbr")},
    {_partners("health_id", "welfare_id", "health_to_welfare")},
    {_partners("health_id", "welfare_nbr", "health_to_nbr")},
    {_partners("welfare_nbr", "health_id", "nbr_to_health")},
    {_partners("welfare_nbr", "welfare_id", "nbr_to_welfare")}
  FROM d
)
SELECT *, CASE WHEN welfare_to_health >= 2 OR welfare_to_nbr >= 2 OR health_to_welfare >= 2
                 OR health_to_nbr >= 2 OR nbr_to_health >= 2 OR nbr_to_welfare >= 2
               THEN 1 ELSE 0 END AS bad_id_flag
FROM c
"""

CROSSWALK_AGREEMENT_SQL = """
WITH k AS (SELECT DISTINCT welfare_id FROM service_roster),
pairs AS (
  SELECT k.welfare_id, c.person_id AS a, w.person_id AS b FROM k
  LEFT JOIN concordance c ON c.welfare_id = k.welfare_id
  LEFT JOIN welfare_numbers w ON w.welfare_id = k.welfare_id
)
SELECT group_label, count(DISTINCT welfare_id) AS n FROM (
  SELECT welfare_id,
         CASE WHEN a IS NULL AND b IS NULL THEN 'Both null'
              WHEN a IS NULL THEN 'Only welfare_numbers table'
              WHEN b IS NULL THEN 'Only concordance table'
              WHEN a = b THEN 'Match' ELSE 'Different' END AS group_label
  FROM pairs) l
GROUP BY group_label
"""

WELFARE_ROUTE_AGREEMENT_SQL = f"""
WITH d AS ({DEDUP}),
pairs AS (
  SELECT d.welfare_id, a.person_id AS pa, b.person_id AS pb FROM d
  LEFT JOIN welfare_numbers a ON a.welfare_id = d.welfare_id
  LEFT JOIN welfare_numbers b ON b.welfare_nbr = d.welfare_nbr
)
SELECT group_label, count(DISTINCT welfare_id) AS n FROM (
  SELECT welfare_id,
         CASE WHEN pa IS NULL AND pb IS NULL THEN 'Both null'
              WHEN pa IS NULL THEN 'Only welfare_nbr matches'
              WHEN pb IS NULL THEN 'Only welfare_id matches'
              WHEN pa = pb THEN 'Match' ELSE 'Different' END AS group_label
  FROM pairs) l
GROUP BY group_label
"""

ROSTER_LINK_RESOLVE_SQL = f"""
WITH f AS ({ROSTER_CONFLICT_FLAGS_SQL}),
j AS (
  SELECT f.*, h.person_id AS person_health, w.person_id AS person_welfare,
         n.person_id AS person_nbr
  FROM f
  LEFT JOIN concordance h ON h.health_id = f.health_id
  LEFT JOIN concordance w ON w.welfare_id = f.welfare_id
  LEFT JOIN welfare_numbers n ON n.welfare_nbr = f.welfare_nbr
)
SELECT *,
  CAST((health_id IS NOT NULL)::INT + (welfare_id IS NOT NULL)::INT
       + (welfare_nbr IS NOT NULL)::INT AS INTEGER) AS n_agency_ids,
  CAST((health_id IS NOT NULL AND person_health IS NULL)::INT
       + (welfare_id IS NOT NULL AND person_welfare IS NULL)::INT
       + (welfare_nbr IS NOT NULL AND person_nbr IS NULL)::INT AS INTEGER) AS n_failures_to_link,
  CAST((person_health IS NOT NULL)::INT + (person_welfare IS NOT NULL)::INT
       + (person_nbr IS NOT NULL)::INT AS INTEGER) AS n_linked_ids,
  CAST(len(list_distinct([person_health, person_welfare, person_nbr])) AS INTEGER)
       AS n_distinct_persons
FROM j
"""

LINK_QUALITY_SUMMARY_SQL = f"""
SELECT bad_id_flag, n_agency_ids, n_failures_to_link, n_linked_ids, n_distinct_persons,
       count(*) AS n
FROM ({ROSTER_LINK_RESOLVE_SQL}) r GROUP BY 1, 2, 3, 4, 5
"""

LINK_ACCEPT_SQL = f"""
SELECT coalesce(person_health, person_welfare, person_nbr) AS person_id,
       CAST(n_agency_ids AS VARCHAR) || ' agency ids - '
       || CASE WHEN n_failures_to_link = 0 THEN 'all linked - '
               ELSE 'one or more failures to link - ' END
       || 'all person ids agree'
       || CASE WHEN bad_id_flag = 1 THEN ' - id duplicated elsewhere' ELSE '' END AS match_quality
FROM ({ROSTER_LINK_RESOLVE_SQL}) r
WHERE n_distinct_persons = 1
  AND (bad_id_flag = 0 OR (n_failures_to_link = 0 AND n_agency_ids = 3))
"""

ROSTER_LINK_BUILD_SQL = LINK_ACCEPT_SQL

CROSSWALK_ATTACH_SQL = """
SELECT c.person_id, r.welfare_id, r.welfare_nbr, r.branch, r.intake_year
FROM service_roster r JOIN concordance c ON c.health_id = r.health_id
"""
