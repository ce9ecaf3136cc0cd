-- Open facilities per district and month, and those that sent each antenatal input (as_of 2020-07-15).
WITH RECURSIVE walk(org_unit_id, depth, district) AS (
  SELECT DISTINCT org_unit_id, 1, CAST(NULL AS BIGINT) FROM org_units WHERE parent_id IS NULL
  UNION ALL
  SELECT u.org_unit_id, w.depth + 1, CASE WHEN w.depth = 2 THEN u.org_unit_id ELSE w.district END
  FROM (SELECT DISTINCT org_unit_id, parent_id FROM org_units) u JOIN walk w ON u.parent_id = w.org_unit_id
), months AS (SELECT CAST(unnest(range(DATE '2014-09-01', DATE '2020-07-01', INTERVAL 1 MONTH)) AS DATE) AS month
), expected AS (
  SELECT w.district, u.org_unit_id, m.month, c.metric
  FROM walk w JOIN org_units u USING (org_unit_id) JOIN months m ON u.opened <= m.month
       CROSS JOIN (SELECT DISTINCT metric FROM metric_catalog WHERE family = 'antenatal_inputs') c
  WHERE w.depth = 5 AND NOT u.closed
), counted AS (
  SELECT district, month, metric, count(*) AS expected, count(*) FILTER (EXISTS (
    FROM metric_values v WHERE v.metric = e.metric AND v.org_unit_id = e.org_unit_id AND date_trunc('month', v.period_start) = e.month
      AND try_cast(trim(v.value) AS DECIMAL(30, 6)) IS NOT NULL)) AS reported
  FROM expected e GROUP BY ALL
)
SELECT district AS org_unit_id, month, metric, expected, reported, round(100.0 * reported / expected + 1e-9, 1) AS rate FROM counted
