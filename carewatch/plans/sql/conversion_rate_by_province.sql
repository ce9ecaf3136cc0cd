-- Subscriptions, conversions and rate per depth-2 unit, channel and year.
WITH RECURSIVE u AS (SELECT org_unit_id, parent_id, name, is_unallocated FROM org_units),
walk(org_unit_id, path) AS (
  SELECT org_unit_id, [org_unit_id] FROM u WHERE parent_id IS NULL
  UNION ALL
  SELECT u.org_unit_id, list_append(w.path, u.org_unit_id)
  FROM u JOIN walk w ON u.parent_id = w.org_unit_id
  WHERE NOT list_contains(w.path, u.org_unit_id)
),
tree AS (SELECT w.org_unit_id, len(w.path) AS depth, w.path, u.parent_id, u.name, u.is_unallocated
         FROM walk w JOIN u USING (org_unit_id)),
anc AS (SELECT org_unit_id, UNNEST(path) AS ancestor_id FROM tree),
f AS (SELECT metric, org_unit_id, year(period_start)::INT AS year, TRY_CAST(trim(value) AS DECIMAL(38,6)) AS num
      FROM metric_values
      WHERE metric IN ('chw_identifications', 'public_subscriptions', 'chw_conversions', 'public_conversions')
        AND TRY_CAST(trim(value) AS DECIMAL(38,6)) IS NOT NULL),
agg AS (
  SELECT t.org_unit_id, CASE WHEN f.metric LIKE 'chw%' THEN 'chw' ELSE 'public' END AS channel, f.year,
         COALESCE(SUM(CASE WHEN f.metric IN ('chw_identifications', 'public_subscriptions') THEN f.num END), 0) AS subscriptions,
         COALESCE(SUM(CASE WHEN f.metric IN ('chw_conversions', 'public_conversions') THEN f.num END), 0) AS conversions
  FROM f JOIN anc a ON a.org_unit_id = f.org_unit_id JOIN tree t ON t.org_unit_id = a.ancestor_id AND t.depth = 2
  GROUP BY 1, 2, 3
)
SELECT org_unit_id, channel, year, subscriptions::DOUBLE AS subscriptions, conversions::DOUBLE AS conversions,
       ROUND(100.0 * CAST(conversions AS DOUBLE) / NULLIF(CAST(subscriptions AS DOUBLE), 0), 1) AS rate
FROM agg
