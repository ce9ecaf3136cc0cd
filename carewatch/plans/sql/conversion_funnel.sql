-- National conversion funnel by channel and lag band (periods 2014-08-01 to 2020-07-15).
WITH s AS (
  SELECT metric, SUM(TRY_CAST(trim(value) AS DECIMAL(38,6))) AS v FROM metric_values
  WHERE period_start >= DATE '2014-08-01' AND period_start <= DATE '2020-07-15' GROUP BY metric
),
conv AS (
  SELECT ch.channel, b.band, COALESCE((SELECT v FROM s WHERE metric = ch.channel || '_conversions_' || b.band), 0) AS c
  FROM (VALUES ('chw'), ('public')) ch(channel), (VALUES ('m0'), ('m1'), ('m2'), ('m3plus')) b(band)
),
by_band AS (
  SELECT channel, band, c FROM conv
  UNION ALL SELECT channel, 'all', SUM(c) FROM conv GROUP BY channel
  UNION ALL SELECT 'all', band, SUM(c) FROM conv GROUP BY band
  UNION ALL SELECT 'all', 'all', SUM(c) FROM conv
),
subs AS (
  SELECT 'chw' AS channel, COALESCE((SELECT v FROM s WHERE metric = 'chw_identifications'), 0) AS n
  UNION ALL SELECT 'public', COALESCE((SELECT v FROM s WHERE metric = 'public_subscriptions'), 0)
  UNION ALL SELECT 'all', COALESCE((SELECT v FROM s WHERE metric = 'chw_identifications'), 0)
                        + COALESCE((SELECT v FROM s WHERE metric = 'public_subscriptions'), 0)
)
SELECT b.channel, b.band, b.c::DOUBLE AS conversions, su.n::DOUBLE AS subscriptions,
       COALESCE((SELECT v FROM s WHERE metric = 'registrations'), 0)::DOUBLE AS registrations,
       COALESCE(ROUND(100.0 * b.c / NULLIF(CASE WHEN b.band = 'all'
              THEN (SELECT c FROM by_band WHERE channel = 'all' AND band = 'all')
              ELSE (SELECT c FROM by_band x WHERE x.channel = b.channel AND x.band = 'all') END, 0), 1), 0) AS share,
       CASE WHEN b.band = 'all' THEN COALESCE(ROUND(100.0 * b.c / NULLIF(su.n, 0), 1), 0) END AS rate
FROM by_band b JOIN subs su USING (channel)
