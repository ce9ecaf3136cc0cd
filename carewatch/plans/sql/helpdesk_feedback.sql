-- Helpdesk compliments and complaints by the lower-cased prefix of a single helpdesk type.
WITH h AS (
  SELECT DISTINCT event_id, org_unit_id, CAST(event_ts AS DATE) AS day
  FROM program_events
  WHERE stage = 'helpdesk' AND event_ts >= TIMESTAMP '2014-03-29' AND event_ts < TIMESTAMP '2020-07-15'
    AND enrollment_id IN (SELECT enrollment_id FROM enrollments)
), sv AS (
  SELECT event_id, CASE WHEN count(*) = count(value) AND min(value) = max(value) THEN min(value) END AS value
  FROM event_values WHERE field = 'helpdesk_type' GROUP BY event_id
), k AS (
  SELECT h.*, CASE WHEN starts_with(lower(sv.value), 'complimen') THEN 'compliments'
                   WHEN starts_with(lower(sv.value), 'complain') THEN 'complaints' END AS metric
  FROM h JOIN sv USING (event_id)
)
SELECT metric, 'default' AS category, 'day' AS period_type, day AS period_start, org_unit_id,
       CAST(count(*) AS BIGINT) AS value
FROM k WHERE metric IS NOT NULL GROUP BY ALL
