-- Daily signups over the whole history before 2020-07-15.
SELECT CASE stage WHEN 'registration' THEN 'registrations' WHEN 'chw_identification' THEN 'chw_identifications'
                  ELSE 'public_subscriptions' END AS metric,
       'default' AS category, 'day' AS period_type, CAST(event_ts AS DATE) AS period_start, org_unit_id,
       COUNT(DISTINCT event_id)::BIGINT AS value
FROM program_events
WHERE stage IN ('registration', 'chw_identification', 'public_subscription') AND event_ts < TIMESTAMP '2020-07-15'
  AND enrollment_id IN (SELECT enrollment_id FROM enrollments)
GROUP BY ALL
