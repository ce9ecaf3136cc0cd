-- Cumulative national totals and the latest registration day (as_of 2020-07-15).
WITH RECURSIVE u AS (SELECT org_unit_id, parent_id FROM org_units),
walk(org_unit_id, path) AS (
  SELECT org_unit_id, [org_unit_id] FROM u WHERE parent_id IS NULL
  UNION ALL
  SELECT u.org_unit_id, list_append(w.path, u.org_unit_id) FROM u JOIN walk w ON u.parent_id = w.org_unit_id
  WHERE NOT list_contains(w.path, u.org_unit_id)
),
ev AS (
  SELECT DISTINCT event_id, stage, org_unit_id FROM program_events
  WHERE event_ts >= TIMESTAMP '2014-08-01' AND event_ts < TIMESTAMP '2020-07-15'
    AND stage IN ('registration', 'chw_identification', 'public_subscription', 'service_rating')
)
SELECT
  (SELECT COUNT(*) FROM ev WHERE stage = 'registration')::BIGINT AS registrations,
  (SELECT COUNT(*) FROM ev WHERE stage = 'chw_identification')::BIGINT AS chw_identifications,
  (SELECT COUNT(*) FROM ev WHERE stage = 'public_subscription')::BIGINT AS public_subscriptions,
  (SELECT COUNT(*) FROM ev WHERE stage = 'service_rating')::BIGINT AS ratings,
  (SELECT COUNT(DISTINCT org_unit_id) FROM ev WHERE stage = 'registration'
     AND org_unit_id IN (SELECT org_unit_id FROM walk WHERE len(path) = 5))::BIGINT AS active_facilities,
  (SELECT COUNT(DISTINCT value) FROM person_attributes WHERE attribute = 'phone')::BIGINT AS unique_phones,
  (SELECT COALESCE(SUM(TRY_CAST(trim(value) AS DECIMAL(38,6))), 0) FROM metric_values
     WHERE metric = 'opt_outs_total' AND period_start < DATE '2020-07-15')::DOUBLE AS opt_outs,
  COALESCE((SELECT MAX(CAST(event_ts AS DATE)) FROM program_events
     WHERE stage = 'registration' AND event_ts < TIMESTAMP '2020-07-15'), DATE '1994-01-01') AS latest_day
