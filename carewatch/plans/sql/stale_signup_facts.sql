-- Stored daily signup counts that a full recount before 2020-07-15 contradicts.
WITH c AS (
  SELECT CASE stage WHEN 'registration' THEN 'registrations' WHEN 'chw_identification' THEN 'chw_identifications'
                    ELSE 'public_subscriptions' END AS metric,
         CAST(event_ts AS DATE) AS period_start, org_unit_id, COUNT(DISTINCT event_id) AS counted
  FROM program_events
  WHERE stage IN ('registration', 'chw_identification', 'public_subscription') AND event_ts < TIMESTAMP '2020-07-15'
    AND enrollment_id IN (SELECT enrollment_id FROM enrollments)
  GROUP BY ALL
),
s AS (SELECT DISTINCT metric, period_start, org_unit_id, TRY_CAST(trim(value) AS DECIMAL(38,6)) AS stored FROM metric_values
      WHERE metric IN ('registrations', 'chw_identifications', 'public_subscriptions') AND period_type = 'day'
        AND period_start < DATE '2020-07-15'),
j AS (SELECT COALESCE(s.metric, c.metric) AS metric, COALESCE(s.period_start, c.period_start) AS period_start,
             COALESCE(s.org_unit_id, c.org_unit_id) AS org_unit_id, s.stored, c.counted, s.metric IS NOT NULL AS has_stored
      FROM s FULL OUTER JOIN c ON s.metric = c.metric AND s.period_start = c.period_start AND s.org_unit_id = c.org_unit_id)
SELECT metric, period_start, org_unit_id, stored::DOUBLE AS stored, COALESCE(counted, 0)::BIGINT AS counted,
       CASE WHEN NOT has_stored THEN 'missing' WHEN counted IS NULL THEN 'stale' ELSE 'wrong' END AS kind
FROM j WHERE stored IS NULL OR stored <> COALESCE(counted, 0)
