-- Each opt-out reason's share of the six reasons per depth-2 unit, all periods.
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
f AS (SELECT metric, org_unit_id, TRY_CAST(trim(value) AS DECIMAL(38,6)) AS num FROM metric_values
      WHERE metric IN ('opt_outs_miscarriage', 'opt_outs_stillborn', 'opt_outs_baby_loss', 'opt_outs_not_useful',
                       'opt_outs_other', 'opt_outs_unknown') AND TRY_CAST(trim(value) AS DECIMAL(38,6)) IS NOT NULL),
agg AS (
  SELECT t.org_unit_id, f.metric AS reason, SUM(f.num) AS opt_outs
  FROM f JOIN anc a ON a.org_unit_id = f.org_unit_id JOIN tree t ON t.org_unit_id = a.ancestor_id AND t.depth = 2
  GROUP BY 1, 2
)
SELECT org_unit_id, reason, opt_outs::DOUBLE AS opt_outs,
       COALESCE(ROUND(100.0 * CAST(opt_outs AS DOUBLE) / NULLIF(CAST(SUM(opt_outs) OVER (PARTITION BY org_unit_id) AS DOUBLE), 0), 1), 0) AS share
FROM agg
