-- Facilities with registrations before April 2020 and none from April to June 2020, as of 15 July 2020.
WITH RECURSIVE u AS (SELECT org_unit_id, parent_id, name FROM org_units),
walk(org_unit_id, path) AS (
  SELECT org_unit_id, [org_unit_id] FROM u WHERE parent_id IS NULL
  UNION ALL
  SELECT u.org_unit_id, list_append(w.path, u.org_unit_id) FROM u JOIN walk w ON u.parent_id = w.org_unit_id
  WHERE NOT list_contains(w.path, u.org_unit_id)
),
last AS (SELECT org_unit_id, MAX(CAST(event_ts AS DATE)) AS last_registration, MIN(event_ts) AS first_ts,
                COUNT(*) FILTER (event_ts >= TIMESTAMP '2020-04-01' AND event_ts < TIMESTAMP '2020-07-01') AS recent
         FROM program_events
         WHERE stage = 'registration' AND event_ts < TIMESTAMP '2020-07-15' GROUP BY org_unit_id)
SELECT l.org_unit_id, u.name, l.last_registration,
       GREATEST(0, 2020 * 12 + 7 - year(l.last_registration) * 12 - month(l.last_registration) - 1)::INT AS months_silent
FROM last l JOIN walk w USING (org_unit_id) JOIN u USING (org_unit_id)
WHERE len(w.path) = 5 AND l.first_ts < TIMESTAMP '2020-04-01' AND l.recent = 0
