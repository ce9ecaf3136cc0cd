-- June 2020 registrations, target and achievement per child of the root.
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
facts AS (SELECT metric, org_unit_id, TRY_CAST(trim(value) AS DECIMAL(38,6)) AS num FROM metric_values
  WHERE metric IN ('registrations', 'target_prior_year_first_visits') AND period_start >= DATE '2020-06-01' AND period_start < DATE '2020-07-01' AND TRY_CAST(trim(value) AS DECIMAL(38,6)) IS NOT NULL),
sums AS (SELECT a.ancestor_id AS org_unit_id, SUM(CASE WHEN f.metric = 'registrations' THEN f.num END) AS registrations, COUNT(CASE WHEN f.metric = 'registrations' THEN 1 END) AS registrations_rows, SUM(CASE WHEN f.metric = 'target_prior_year_first_visits' THEN f.num END) AS target, COUNT(CASE WHEN f.metric = 'target_prior_year_first_visits' THEN 1 END) AS target_rows
  FROM facts f JOIN anc a ON a.org_unit_id = f.org_unit_id GROUP BY a.ancestor_id)
SELECT t.org_unit_id, COALESCE(s.registrations, 0)::DOUBLE AS registrations, COALESCE(s.target, 0)::DOUBLE AS target,
       ROUND(100.0 * CAST(COALESCE(s.registrations, 0) AS DOUBLE) / NULLIF(CAST(COALESCE(s.target, 0) AS DOUBLE), 0), 1) AS achievement
FROM tree t LEFT JOIN sums s USING (org_unit_id) WHERE t.depth = 2
