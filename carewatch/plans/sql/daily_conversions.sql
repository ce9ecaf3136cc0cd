-- Conversion pairs listed explicitly: windowed registration x subscription of the same enrollment.
WITH r AS (
  SELECT DISTINCT event_id, enrollment_id, org_unit_id, CAST(event_ts AS DATE) AS day
  FROM program_events
  WHERE stage = 'registration' AND event_ts >= TIMESTAMP '2014-03-29' AND event_ts < TIMESTAMP '2020-07-15'
), o AS (
  SELECT DISTINCT event_id, enrollment_id, stage FROM program_events
  WHERE stage IN ('chw_identification', 'public_subscription') AND event_ts IS NOT NULL
)
SELECT CASE o.stage WHEN 'chw_identification' THEN 'chw_conversions' ELSE 'public_conversions' END AS metric,
       'default' AS category, 'day' AS period_type, r.day AS period_start, r.org_unit_id,
       CAST(count(*) AS BIGINT) AS value
FROM r JOIN o USING (enrollment_id) GROUP BY ALL
