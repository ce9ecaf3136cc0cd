-- Registrations and compliments of 2019 below the lowest-id regular province, by month and unit.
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
root AS (SELECT MIN(org_unit_id) AS id FROM tree WHERE depth = 2 AND NOT is_unallocated),
inside AS (SELECT org_unit_id FROM tree WHERE list_contains(path, (SELECT id FROM root)))
SELECT metric, category, CAST(date_trunc('month', period_start) AS DATE) AS month, org_unit_id,
       SUM(TRY_CAST(trim(value) AS DECIMAL(38,6)))::DOUBLE AS value
FROM metric_values
WHERE metric IN ('registrations', 'compliments') AND period_start >= DATE '2019-01-01' AND period_start < DATE '2020-01-01'
  AND org_unit_id IN (SELECT org_unit_id FROM inside) AND TRY_CAST(trim(value) AS DECIMAL(38,6)) IS NOT NULL
GROUP BY ALL
