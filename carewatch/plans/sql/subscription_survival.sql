-- Kaplan-Meier estimate per province in whole weeks since the first signup (as_of 2020-07-15).
WITH RECURSIVE up AS (
  SELECT org_unit_id AS unit, org_unit_id AS above, parent_id, 0 AS steps FROM org_units
  UNION ALL
  SELECT up.unit, o.org_unit_id, o.parent_id, steps + 1 FROM up JOIN org_units o ON o.org_unit_id = up.parent_id
), province AS (
  SELECT unit, max(CASE WHEN steps = top - 1 THEN above END) AS org_unit_id
  FROM (SELECT *, max(steps) OVER (PARTITION BY unit) AS top FROM up) GROUP BY unit
), ev AS (
  SELECT DISTINCT event_id, enrollment_id, stage, org_unit_id, event_ts FROM program_events
  WHERE event_ts >= TIMESTAMP '2014-08-01' AND event_ts < TIMESTAMP '2020-07-15' AND enrollment_id IN (SELECT enrollment_id FROM enrollments)
), s AS (
  SELECT * FROM ev WHERE stage IN ('registration', 'chw_identification', 'public_subscription')
  QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY event_ts, event_id) = 1
), life AS (
  SELECT s.enrollment_id, s.org_unit_id AS unit, s.event_ts AS start_ts, min(o.event_ts) AS end_ts
  FROM s LEFT JOIN ev o ON o.enrollment_id = s.enrollment_id AND o.stage = 'opt_out' AND o.event_ts >= s.event_ts GROUP BY ALL
), l AS (
  SELECT p.org_unit_id, end_ts IS NOT NULL AS ended,
         (epoch_us(coalesce(end_ts, TIMESTAMP '2020-07-15')) - epoch_us(start_ts)) // 604800000000 AS weeks
  FROM life LEFT JOIN province p USING (unit)
), grid AS (
  SELECT org_unit_id, unnest(range(max(weeks) + 1)) AS week FROM l GROUP BY org_unit_id
), counted AS (
  SELECT g.org_unit_id, g.week, count(*) AS at_risk, count(*) FILTER (l.ended AND l.weeks = g.week) AS ended
  FROM grid g JOIN l ON l.org_unit_id IS NOT DISTINCT FROM g.org_unit_id AND l.weeks >= g.week GROUP BY ALL
)
SELECT org_unit_id, CAST(week AS INT) AS week, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY org_unit_id ORDER BY week) AS remaining
FROM counted
