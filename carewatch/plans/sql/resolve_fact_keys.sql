-- Stored facts with catalog metric ids and calendar period ids.
WITH f AS (SELECT DISTINCT metric, category, period_type, period_start, org_unit_id FROM metric_values),
c AS (SELECT metric, category, MIN(metric_id) AS metric_id FROM metric_catalog GROUP BY ALL),
p AS (SELECT period_type, period_start, MIN(period_id) AS period_id FROM periods GROUP BY ALL)
SELECT f.metric, f.category, f.period_type, f.period_start, f.org_unit_id, c.metric_id::BIGINT AS metric_id,
       p.period_id::BIGINT AS period_id, c.metric_id IS NOT NULL AND p.period_id IS NOT NULL AS resolved
FROM f LEFT JOIN c USING (metric, category) LEFT JOIN p USING (period_type, period_start)
