-- Nurse opt-outs of people holding a non-null nurse key, from the window start on.
SELECT 'nurse_opt_outs' AS metric, 'default' AS category, 'day' AS period_type,
       CAST(event_ts AS DATE) AS period_start, org_unit_id, CAST(count(*) AS BIGINT) AS value
FROM (
  SELECT DISTINCT p.event_id, p.org_unit_id, p.event_ts
  FROM program_events p JOIN enrollments e ON e.enrollment_id = p.enrollment_id
  WHERE p.stage = 'nurse_opt_out' AND p.event_ts >= TIMESTAMP '2014-03-29'
    AND e.entity_id IN (SELECT entity_id FROM person_attributes WHERE attribute = 'nurse_key' AND value IS NOT NULL)
)
GROUP BY ALL
