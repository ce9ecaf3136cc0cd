-- First registration per nurse key (lowest event id), counted when dated 2016-01-01 to as_of.
WITH ev AS (
  SELECT DISTINCT p.event_id, p.org_unit_id, p.event_ts, e.entity_id
  FROM program_events p JOIN enrollments e ON e.enrollment_id = p.enrollment_id
  WHERE p.stage = 'nurse_registration'
), cand AS (
  SELECT pa.value AS nurse_key, ev.* FROM ev JOIN person_attributes pa ON pa.entity_id = ev.entity_id
  WHERE pa.attribute = 'nurse_key' AND pa.value IS NOT NULL
), first AS (
  SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY nurse_key ORDER BY event_id) = 1
)
SELECT 'nurse_registrations' AS metric, 'default' AS category, 'day' AS period_type,
       CAST(event_ts AS DATE) AS period_start, org_unit_id, CAST(count(*) AS BIGINT) AS value
FROM first
WHERE event_ts >= TIMESTAMP '2016-01-01' AND event_ts < TIMESTAMP '2020-07-15'
GROUP BY ALL
