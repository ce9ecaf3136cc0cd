-- Window opt-outs with one valid reason per unit and month, by whole months since the
-- enrollment's first timed registration (as_of 2020-07-15, days 2300).
WITH reason AS (
  SELECT event_id FROM event_values WHERE field = 'opt_out_reason' GROUP BY event_id
  HAVING COUNT(*) = COUNT(value) AND MIN(value) = MAX(value) AND MIN(value) IN ('1', '2', '3', '4', '5', '6')
),
outs AS (SELECT DISTINCT event_id, enrollment_id, org_unit_id, event_ts FROM program_events
         WHERE stage = 'opt_out' AND event_ts >= TIMESTAMP '2014-03-29' AND event_ts < TIMESTAMP '2020-07-15'
           AND event_id IN (SELECT event_id FROM reason)),
firsts AS (SELECT enrollment_id, MIN(event_ts) AS f FROM program_events
           WHERE stage = 'registration' AND event_ts IS NOT NULL GROUP BY enrollment_id),
lagged AS (
  SELECT o.org_unit_id, CAST(date_trunc('month', o.event_ts) AS DATE) AS month, f.f,
         CASE WHEN o.event_ts >= f.f
              THEN (year(o.event_ts) - year(f.f)) * 12 + month(o.event_ts) - month(f.f)
                   - CASE WHEN (day(o.event_ts), epoch_us(o.event_ts) % 86400000000) < (day(f.f), epoch_us(f.f) % 86400000000) THEN 1 ELSE 0 END
              ELSE -((year(f.f) - year(o.event_ts)) * 12 + month(f.f) - month(o.event_ts)
                   - CASE WHEN (day(f.f), epoch_us(f.f) % 86400000000) < (day(o.event_ts), epoch_us(o.event_ts) % 86400000000) THEN 1 ELSE 0 END)
         END AS lag
  FROM outs o LEFT JOIN firsts f USING (enrollment_id)
)
SELECT org_unit_id, month,
       CASE WHEN f IS NULL THEN 'no_registration' WHEN lag >= 9 THEN '9_plus' WHEN lag >= 6 THEN '6_8'
            WHEN lag >= 3 THEN '3_5' ELSE 'under_3' END AS band,
       COUNT(*)::BIGINT AS opt_outs
FROM lagged GROUP BY ALL
