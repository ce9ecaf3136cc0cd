-- Facilities by the month of their first registration before 2020-07-15, and cumulatively.
WITH RECURSIVE u AS (SELECT org_unit_id, parent_id, name, is_unallocated FROM org_units),
walk(org_unit_id, path) AS (
  SELECT org_unit_id, [org_unit_id] FROM u WHERE parent_id IS NULL
  UNION ALL
  SELECT u.org_unit_id, list_append(w.path, u.org_unit_id)
  FROM u JOIN walk w ON u.parent_id = w.org_unit_id
  WHERE NOT list_contains(w.path, u.org_unit_id)
),
tree AS (SELECT w.org_unit_id, len(w.path) AS depth, w.path, u.parent_id, u.name, u.is_unallocated
         FROM walk w JOIN u USING (org_unit_id)),
anc AS (SELECT org_unit_id, UNNEST(path) AS ancestor_id FROM tree),
firsts AS (
  SELECT org_unit_id, MIN(CAST(event_ts AS DATE)) AS first_day FROM program_events
  WHERE stage = 'registration' AND event_ts < TIMESTAMP '2020-07-15'
    AND org_unit_id IN (SELECT org_unit_id FROM tree WHERE depth = 5)
  GROUP BY org_unit_id
),
m AS (SELECT CAST(date_trunc('month', first_day) AS DATE) AS month, COUNT(*) AS n FROM firsts GROUP BY 1)
SELECT month, n::BIGINT AS new_facilities, SUM(n) OVER (ORDER BY month)::BIGINT AS active_facilities FROM m
