-- Registrations banded by days to a valid, unambiguous due date.
WITH r AS (
  SELECT DISTINCT event_id, org_unit_id, event_ts, CAST(event_ts AS DATE) AS day
  FROM program_events
  WHERE stage = 'registration' AND event_ts >= TIMESTAMP '2014-08-01' AND event_ts < TIMESTAMP '2020-07-15'
), sv AS (
  SELECT event_id, CASE WHEN count(*) = count(value) AND min(value) = max(value) THEN min(value) END AS value
  FROM event_values WHERE field = 'due_date' GROUP BY event_id
), d AS (
  SELECT r.*, date_diff('day', r.day, TRY_CAST(sv.value AS DATE)) AS d
  FROM r JOIN sv USING (event_id)
  WHERE regexp_full_match(sv.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(sv.value AS DATE) IS NOT NULL
), b AS (
  SELECT *, CASE WHEN d <= 146 AND event_ts >= TIMESTAMP '2014-03-29' THEN 'gestation_low'
                 WHEN d BETWEEN 147 AND 244 AND event_ts >= TIMESTAMP '2014-03-29' THEN 'gestation_mid'
                 WHEN d >= 245 THEN 'gestation_high' END AS metric
  FROM d
)
SELECT metric, 'default' AS category, 'day' AS period_type, day AS period_start, org_unit_id,
       CAST(count(*) AS BIGINT) AS value
FROM b WHERE metric IS NOT NULL GROUP BY ALL
