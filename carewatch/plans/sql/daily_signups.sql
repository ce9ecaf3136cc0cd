-- Daily signups per unit: distinct events of the three signup stages in [as_of - days, as_of)
-- whose enrollment exists (as_of 2020-07-15, days 2300).
WITH ev AS (
  SELECT DISTINCT event_id, stage, org_unit_id, CAST(event_ts AS DATE) AS day
  FROM program_events
  WHERE stage IN ('registration', 'chw_identification', 'public_subscription')
    AND event_ts >= TIMESTAMP '2014-03-29' AND event_ts < TIMESTAMP '2020-07-15'
    AND enrollment_id IN (SELECT enrollment_id FROM enrollments)
)
SELECT CASE stage WHEN 'registration' THEN 'registrations'
                  WHEN 'chw_identification' THEN 'chw_identifications'
                  ELSE 'public_subscriptions' END AS metric,
       'default' AS category, 'day' AS period_type, day AS period_start, org_unit_id,
       CAST(count(*) AS BIGINT) AS value
FROM ev GROUP BY ALL
