-- The store after merging daily signups of [2014-03-29, 2020-07-15) (as_of 2020-07-15, days 2300).
WITH t AS (
  SELECT CASE stage WHEN 'registration' THEN 'registrations' WHEN 'chw_identification' THEN 'chw_identifications'
                    ELSE 'public_subscriptions' END AS metric,
         'default' AS category, 'day' AS period_type, CAST(event_ts AS DATE) AS period_start, org_unit_id,
         COUNT(DISTINCT event_id) AS n
  FROM program_events
  WHERE stage IN ('registration', 'chw_identification', 'public_subscription')
    AND event_ts >= TIMESTAMP '2014-03-29' AND event_ts < TIMESTAMP '2020-07-15'
    AND enrollment_id IN (SELECT enrollment_id FROM enrollments)
  GROUP BY ALL
),
s AS (SELECT DISTINCT metric, category, period_type, period_start, org_unit_id, value, stored_by, followup, deleted FROM metric_values)
SELECT COALESCE(s.metric, t.metric) AS metric, COALESCE(s.category, t.category) AS category,
       COALESCE(s.period_type, t.period_type) AS period_type, COALESCE(s.period_start, t.period_start) AS period_start,
       COALESCE(s.org_unit_id, t.org_unit_id) AS org_unit_id,
       CASE WHEN t.n IS NOT NULL THEN CAST(t.n AS VARCHAR) ELSE s.value END AS value,
       COALESCE(s.stored_by, 'refresh') AS stored_by, COALESCE(s.followup, false) AS followup, COALESCE(s.deleted, false) AS deleted
FROM s FULL OUTER JOIN t ON s.metric = t.metric AND s.category = t.category AND s.period_type = t.period_type
  AND s.period_start = t.period_start AND s.org_unit_id = t.org_unit_id
