-- State of every enrollment at the midnights between months, by its latest signup or opt-out before (as_of 2020-07-15).
WITH RECURSIVE walk(org_unit_id, depth, province) AS (
  SELECT DISTINCT org_unit_id, 1, CAST(NULL AS BIGINT) FROM org_units WHERE parent_id IS NULL
  UNION ALL
  SELECT u.org_unit_id, w.depth + 1, CASE WHEN w.depth = 1 THEN u.org_unit_id ELSE w.province END
  FROM (SELECT DISTINCT org_unit_id, parent_id FROM org_units) u JOIN walk w ON u.parent_id = w.org_unit_id
), ev AS (
  SELECT DISTINCT event_id, enrollment_id, stage, org_unit_id, event_ts FROM program_events
  WHERE stage IN ('registration', 'chw_identification', 'public_subscription', 'opt_out')
    AND event_ts >= TIMESTAMP '2014-08-01' AND enrollment_id IN (SELECT enrollment_id FROM enrollments)
), midnights AS (SELECT CAST(unnest(range(DATE '2014-08-01', DATE '2020-07-02', INTERVAL 1 MONTH)) AS DATE) AS midnight
), latest AS (
  SELECT m.midnight, ev.enrollment_id, arg_max({'stage': stage, 'unit': org_unit_id}, (event_ts, stage = 'opt_out', event_id)) AS e
  FROM midnights m JOIN ev ON ev.event_ts < m.midnight GROUP BY ALL
), active AS (
  SELECT midnight, enrollment_id, coalesce(w.province, -1) AS province
  FROM latest LEFT JOIN walk w ON w.org_unit_id = latest.e.unit WHERE latest.e.stage <> 'opt_out'
), grid AS (
  SELECT u.id, m.midnight AS month, CAST(m.midnight + INTERVAL 1 MONTH AS DATE) AS next
  FROM (SELECT org_unit_id AS id FROM walk WHERE depth = 2 UNION ALL SELECT -1) u, midnights m WHERE m.midnight < DATE '2020-07-01'
)
SELECT nullif(id, -1) AS org_unit_id, month,
       (SELECT count(*) FROM active a WHERE a.midnight = month AND a.province = id) AS opening,
       (SELECT count(*) FROM active a WHERE a.midnight = next AND a.province = id AND NOT EXISTS (
          FROM active b WHERE b.midnight = month AND b.province = id AND b.enrollment_id = a.enrollment_id)) AS joined,
       (SELECT count(*) FROM active a WHERE a.midnight = month AND a.province = id AND NOT EXISTS (
          FROM active b WHERE b.midnight = next AND b.province = id AND b.enrollment_id = a.enrollment_id)) AS departed,
       (SELECT count(*) FROM active a WHERE a.midnight = next AND a.province = id) AS closing
FROM grid
