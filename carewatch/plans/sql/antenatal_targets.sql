-- Targets: stored antenatal-visit inputs from as_of - 90 days on, times the rate in force on the
-- period start (0.6 to 2015-12-31, 0.8 from 2016-01-01 to 2016-12-01, 1 from 2017-01-01).
WITH inputs AS (
  SELECT metric, period_type, period_start, org_unit_id, TRY_CAST(trim(value) AS DECIMAL(38,6)) AS num
  FROM metric_values
  WHERE metric IN ('prior_year_first_visits', 'first_visits', 'visits_before_20w', 'visits_from_20w')
    AND period_start >= DATE '2020-04-16'
), rated AS (
  SELECT *, CASE WHEN period_start <= DATE '2015-12-31' THEN 0.6
                 WHEN period_start BETWEEN DATE '2016-01-01' AND DATE '2016-12-01' THEN 0.8
                 WHEN period_start >= DATE '2017-01-01' THEN 1.0 END AS rate
  FROM inputs
)
SELECT 'target_' || metric AS metric, 'default' AS category, period_type, period_start, org_unit_id,
       CAST(num * rate AS DOUBLE) AS value
FROM rated WHERE num IS NOT NULL AND rate IS NOT NULL
