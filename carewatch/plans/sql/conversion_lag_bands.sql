-- Conversion pairs banded by whole months from the subscription O to the registration R.
WITH r AS (
  SELECT DISTINCT event_id, enrollment_id, org_unit_id, event_ts AS ts
  FROM program_events
  WHERE stage = 'registration' AND event_ts >= TIMESTAMP '2014-03-29' AND event_ts < TIMESTAMP '2020-07-15'
), o AS (
  SELECT DISTINCT event_id, enrollment_id, stage, event_ts AS ts FROM program_events
  WHERE stage IN ('chw_identification', 'public_subscription') AND event_ts IS NOT NULL
), p AS (
  SELECT r.org_unit_id, CAST(r.ts AS DATE) AS day,
         CASE o.stage WHEN 'chw_identification' THEN 'chw' ELSE 'public' END AS prefix,
         CASE WHEN r.ts >= o.ts THEN
              12 * (year(r.ts) - year(o.ts)) + month(r.ts) - month(o.ts)
              - CASE WHEN epoch_us(r.ts) - epoch_us(date_trunc('month', r.ts))
                        < epoch_us(o.ts) - epoch_us(date_trunc('month', o.ts)) THEN 1 ELSE 0 END
         ELSE -(12 * (year(o.ts) - year(r.ts)) + month(o.ts) - month(r.ts)
              - CASE WHEN epoch_us(o.ts) - epoch_us(date_trunc('month', o.ts))
                        < epoch_us(r.ts) - epoch_us(date_trunc('month', r.ts)) THEN 1 ELSE 0 END)
         END AS lag
  FROM r JOIN o USING (enrollment_id)
)
SELECT prefix || '_conversions_' || CASE WHEN lag < 1 THEN 'm0' WHEN lag = 1 THEN 'm1'
                                         WHEN lag = 2 THEN 'm2' ELSE 'm3plus' END AS metric,
       'default' AS category, 'day' AS period_type, day AS period_start, org_unit_id,
       CAST(count(*) AS BIGINT) AS value
FROM p GROUP BY ALL
