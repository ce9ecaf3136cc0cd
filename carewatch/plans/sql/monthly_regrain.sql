-- Stored daily facts summed per month and per year.
WITH d AS (SELECT metric, category, org_unit_id, period_start, TRY_CAST(trim(value) AS DECIMAL(38,6)) AS num
           FROM metric_values WHERE period_type = 'day' AND TRY_CAST(trim(value) AS DECIMAL(38,6)) IS NOT NULL)
SELECT 'month' AS grain, CAST(date_trunc('month', period_start) AS DATE) AS period_start, metric, category, org_unit_id,
       SUM(num)::DOUBLE AS value, COUNT(*)::BIGINT AS days FROM d GROUP BY ALL
UNION ALL
SELECT 'year', CAST(date_trunc('year', period_start) AS DATE), metric, category, org_unit_id, SUM(num)::DOUBLE, COUNT(*)::BIGINT
FROM d GROUP BY ALL
