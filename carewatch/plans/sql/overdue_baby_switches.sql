-- Enrollments past the due date of their latest usable registration, without a later switch or opt-out (as_of 2020-07-15).
WITH due AS (
  SELECT event_id, any_value(value) AS value FROM event_values WHERE field = 'due_date'
  GROUP BY event_id HAVING count(DISTINCT value) = 1 AND count(*) = count(value)
), ev AS (
  SELECT DISTINCT event_id, enrollment_id, stage, org_unit_id, event_ts FROM program_events WHERE event_ts < TIMESTAMP '2020-07-15'
), r AS (
  SELECT ev.*, try_cast(due.value AS DATE) AS due_date FROM ev JOIN due USING (event_id)
  WHERE stage = 'registration' AND regexp_full_match(due.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(due.value AS DATE) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY event_ts DESC, event_id DESC) = 1
)
SELECT r.enrollment_id, e.entity_id, r.org_unit_id, r.due_date, CAST(DATE '2020-07-15' - r.due_date AS INT) AS days_overdue
FROM r JOIN enrollments e USING (enrollment_id)
WHERE r.due_date < DATE '2020-07-15' AND NOT EXISTS (
  FROM ev s WHERE s.enrollment_id = r.enrollment_id AND s.stage IN ('baby_switch', 'opt_out') AND s.event_ts >= r.event_ts)
