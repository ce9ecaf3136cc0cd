-- Own and subtree totals of every stored series at every unit.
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
f AS (SELECT org_unit_id, metric, category, TRY_CAST(trim(value) AS DECIMAL(38,6)) AS num FROM metric_values)
SELECT a.ancestor_id AS org_unit_id, f.metric, f.category,
       COALESCE(SUM(CASE WHEN a.ancestor_id = f.org_unit_id THEN f.num END), 0)::DOUBLE AS own,
       COALESCE(SUM(f.num), 0)::DOUBLE AS total
FROM f JOIN anc a ON a.org_unit_id = f.org_unit_id
GROUP BY 1, 2, 3
