-- Report months 2014-09 to 2020-06 with their keys, names and month period ids.
WITH months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2014-09-01', DATE '2020-06-01', INTERVAL 1 MONTH) g(m)),
p AS (SELECT period_start, MIN(period_id) AS period_id FROM periods WHERE period_type = 'month' GROUP BY 1)
SELECT month, strftime(month, '%Y%m') AS key, strftime(month, '%B') AS month_name, month = DATE '2020-07-01' AS partial,
       p.period_id::BIGINT AS period_id
FROM months LEFT JOIN p ON p.period_start = months.month
