-- Registrations and targets of each unit with all units below it, per month (as_of 2020-07-15).
WITH RECURSIVE below(top, unit) AS (
  SELECT org_unit_id, org_unit_id FROM org_units
  UNION SELECT b.top, u.org_unit_id FROM below b JOIN org_units u ON u.parent_id = b.unit
), months AS (SELECT CAST(unnest(range(DATE '2014-09-01', DATE '2020-07-01', INTERVAL 1 MONTH)) AS DATE) AS month
), reg AS (
  SELECT org_unit_id, CAST(date_trunc('month', event_ts) AS DATE) AS month, count(DISTINCT event_id) AS n FROM program_events
  WHERE stage = 'registration' AND enrollment_id IN (SELECT enrollment_id FROM enrollments) GROUP BY ALL
), tgt AS (
  SELECT org_unit_id, CAST(date_trunc('month', period_start) AS DATE) AS month,
         sum(try_cast(trim(value) AS DECIMAL(24, 6)) * CASE WHEN period_start <= DATE '2015-12-31' THEN 0.6 WHEN period_start <= DATE '2016-12-01' THEN 0.8
                                                     WHEN period_start <= DATE '2016-12-31' THEN 0.0 ELSE 1.0 END) AS x
  FROM metric_values WHERE metric = 'prior_year_first_visits' GROUP BY ALL
), r AS (SELECT b.top, reg.month, sum(n) AS n FROM below b JOIN reg ON reg.org_unit_id = b.unit GROUP BY ALL
), g AS (SELECT b.top, tgt.month, sum(x) AS x FROM below b JOIN tgt ON tgt.org_unit_id = b.unit GROUP BY ALL
), f AS (
  SELECT u.org_unit_id, m.month, CAST(coalesce(r.n, 0) AS BIGINT) AS registrations, coalesce(g.x, 0) AS target
  FROM org_units u CROSS JOIN months m LEFT JOIN r ON r.top = u.org_unit_id AND r.month = m.month
       LEFT JOIN g ON g.top = u.org_unit_id AND g.month = m.month
)
SELECT org_unit_id, month, registrations, CAST(target AS DOUBLE) AS target,
       CASE WHEN target <> 0 THEN round(100 * registrations / CAST(target AS DOUBLE) + 1e-9, 1) END AS achievement,
       lag(registrations) OVER w AS previous_month, lag(registrations, 12) OVER w AS prior_year,
       CAST(sum(registrations) OVER (PARTITION BY org_unit_id, year(month) ORDER BY month) AS BIGINT) AS year_to_date
FROM f WINDOW w AS (PARTITION BY org_unit_id ORDER BY month)
