-- Antenatal inputs far from the unit's median, or whose first visits are not the sum of the two parts.
WITH i AS (
  SELECT metric, category, period_type, period_start, org_unit_id, CAST(trim(value) AS DECIMAL(28, 8)) AS exact, CAST(trim(value) AS DOUBLE) AS value
  FROM metric_values WHERE metric IN (SELECT metric FROM metric_catalog WHERE family = 'antenatal_inputs')
    AND regexp_full_match(trim(value), '[+-]?[0-9]+([.][0-9]+)?')
), u AS (
  SELECT metric, category, period_type, org_unit_id, median(value) AS usual FROM i GROUP BY ALL
), d AS (
  SELECT metric, category, period_type, org_unit_id, median(abs(value - usual)) AS spread
  FROM i JOIN u USING (metric, category, period_type, org_unit_id) GROUP BY ALL
), m AS (
  SELECT a.category, a.period_type, a.period_start, a.org_unit_id
  FROM i a JOIN i b USING (category, period_type, period_start, org_unit_id) JOIN i c USING (category, period_type, period_start, org_unit_id)
  WHERE a.metric = 'first_visits' AND b.metric = 'visits_before_20w' AND c.metric = 'visits_from_20w' AND a.exact <> b.exact + c.exact
), f AS (
  SELECT i.*, usual, abs(i.value - usual) > CASE WHEN spread < 1 THEN 5 ELSE 5 * spread END AS outlier,
         metric <> 'prior_year_first_visits' AND (category, period_type, period_start, org_unit_id) IN (SELECT (category, period_type, period_start, org_unit_id) FROM m) AS mismatch
  FROM i JOIN u USING (metric, category, period_type, org_unit_id) JOIN d USING (metric, category, period_type, org_unit_id)
)
SELECT metric, category, period_type, period_start, org_unit_id, value, usual, outlier, mismatch FROM f WHERE outlier OR mismatch
