-- Rating answers 0-3 per question and satisfaction level.
WITH r AS (
  SELECT DISTINCT event_id, org_unit_id, CAST(event_ts AS DATE) AS day
  FROM program_events
  WHERE stage = 'service_rating' AND event_ts >= TIMESTAMP '2014-08-01' AND event_ts < TIMESTAMP '2020-07-15'
), sv AS (
  SELECT event_id, field, CASE WHEN count(*) = count(value) AND min(value) = max(value) THEN min(value) END AS value
  FROM event_values
  WHERE field IN ('rating_cleanliness', 'rating_friendliness', 'rating_privacy', 'rating_waiting_feel', 'rating_waiting_length')
  GROUP BY event_id, field
)
SELECT sv.field AS metric,
       CASE sv.value WHEN '0' THEN 'very_unsatisfied' WHEN '1' THEN 'unsatisfied'
                     WHEN '2' THEN 'satisfied' ELSE 'very_satisfied' END AS category,
       'day' AS period_type, r.day AS period_start, r.org_unit_id, CAST(count(*) AS BIGINT) AS value
FROM r JOIN sv USING (event_id)
WHERE sv.value IN ('0', '1', '2', '3')
GROUP BY ALL
