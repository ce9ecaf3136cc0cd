-- Each person's pregnancies: the next one opens with the first registration after the last one's end.
WITH RECURSIVE due AS (
  SELECT event_id, any_value(value) AS value FROM event_values WHERE field = 'due_date'
  GROUP BY event_id HAVING count(DISTINCT value) = 1 AND count(*) = count(value)
), ev AS (
  SELECT DISTINCT p.event_id, e.entity_id, p.org_unit_id, p.event_ts, CAST(p.event_ts AS DATE) AS day
  FROM program_events p JOIN enrollments e USING (enrollment_id)
  WHERE p.stage = 'registration' AND p.event_ts IS NOT NULL AND e.entity_id IS NOT NULL
), r AS (
  SELECT ev.*, CASE WHEN regexp_full_match(due.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(due.value AS DATE) >= day
                    THEN try_cast(due.value AS DATE) END AS due_date
  FROM ev LEFT JOIN due USING (event_id)
), o AS (
  SELECT *, least(coalesce(due_date, day + 280), day + 280) AS ends FROM r
), p AS (
  SELECT entity_id, 1 AS pregnancy_no, arg_min(o, (event_ts, event_id)) AS f FROM o GROUP BY entity_id
  UNION ALL
  SELECT p.entity_id, p.pregnancy_no + 1, arg_min(o, (o.event_ts, o.event_id))
  FROM p JOIN o ON o.entity_id = p.entity_id AND o.day > p.f.ends GROUP BY p.entity_id, p.pregnancy_no
)
SELECT p.entity_id, pregnancy_no, f.event_id AS event_id, f.org_unit_id AS org_unit_id, f.day AS registered, f.due_date AS due_date,
       count(*) AS registrations
FROM p JOIN r ON r.entity_id = p.entity_id AND r.day BETWEEN f.day AND f.ends GROUP BY ALL
