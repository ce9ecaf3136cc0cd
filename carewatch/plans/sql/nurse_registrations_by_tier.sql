-- First registration per nurse key (lowest event id), dated 2016-01-01 to as_of, at depth-1 units
-- (national) and depth-5 units (facility) of the parent chain.
WITH RECURSIVE u AS (SELECT org_unit_id, parent_id FROM org_units),
walk(org_unit_id, path) AS (
  SELECT org_unit_id, [org_unit_id] FROM u WHERE parent_id IS NULL
  UNION ALL
  SELECT u.org_unit_id, list_append(w.path, u.org_unit_id)
  FROM u JOIN walk w ON u.parent_id = w.org_unit_id
  WHERE NOT list_contains(w.path, u.org_unit_id)
),
ev AS (
  SELECT DISTINCT p.event_id, p.org_unit_id, p.event_ts, e.entity_id
  FROM program_events p JOIN enrollments e ON e.enrollment_id = p.enrollment_id
  WHERE p.stage = 'nurse_registration'
), cand AS (
  SELECT pa.value AS nurse_key, ev.* FROM ev JOIN person_attributes pa ON pa.entity_id = ev.entity_id
  WHERE pa.attribute = 'nurse_key' AND pa.value IS NOT NULL
), first AS (
  SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY nurse_key ORDER BY event_id) = 1
), tiered AS (
  SELECT CASE len(w.path) WHEN 1 THEN 'nurse_registrations_national'
                          WHEN 5 THEN 'nurse_registrations_facility' END AS metric,
         CAST(f.event_ts AS DATE) AS period_start, f.org_unit_id
  FROM first f JOIN walk w USING (org_unit_id)
  WHERE f.event_ts >= TIMESTAMP '2016-01-01' AND f.event_ts < TIMESTAMP '2020-07-15'
)
SELECT metric, 'default' AS category, 'day' AS period_type, period_start, org_unit_id,
       CAST(count(*) AS BIGINT) AS value
FROM tiered WHERE metric IS NOT NULL
GROUP BY ALL
