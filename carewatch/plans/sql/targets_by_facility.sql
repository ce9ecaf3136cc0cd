-- Registrations against targets below the lowest-id regular province (as_of 2020-07-15).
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
facts AS (SELECT metric, org_unit_id, TRY_CAST(trim(value) AS DECIMAL(38,6)) AS num FROM metric_values
  WHERE metric IN ('registrations', 'prior_year_first_visits', 'target_prior_year_first_visits') AND period_start >= DATE '2014-09-01' AND period_start < DATE '2020-07-01' AND TRY_CAST(trim(value) AS DECIMAL(38,6)) IS NOT NULL),
sums AS (SELECT a.ancestor_id AS org_unit_id, SUM(CASE WHEN f.metric = 'registrations' THEN f.num END) AS registrations, COUNT(CASE WHEN f.metric = 'registrations' THEN 1 END) AS registrations_rows, SUM(CASE WHEN f.metric = 'prior_year_first_visits' THEN f.num END) AS prior_year_visits, COUNT(CASE WHEN f.metric = 'prior_year_first_visits' THEN 1 END) AS prior_year_visits_rows, SUM(CASE WHEN f.metric = 'target_prior_year_first_visits' THEN f.num END) AS target, COUNT(CASE WHEN f.metric = 'target_prior_year_first_visits' THEN 1 END) AS target_rows
  FROM facts f JOIN anc a ON a.org_unit_id = f.org_unit_id GROUP BY a.ancestor_id),
rows AS (
  SELECT t.org_unit_id, t.depth::INT AS depth, COALESCE(s.registrations, 0) AS registrations,
         COALESCE(s.prior_year_visits, 0) AS prior_year_visits, COALESCE(s.target, 0) AS target
  FROM tree t LEFT JOIN sums s USING (org_unit_id)
  WHERE t.depth BETWEEN 3 AND 5 AND list_contains(t.path, (SELECT id FROM root))
),
body AS (
  SELECT * FROM rows
  UNION ALL
  SELECT NULL::BIGINT, NULL::INT, COALESCE(SUM(registrations), 0), COALESCE(SUM(prior_year_visits), 0),
         COALESCE(SUM(target), 0) FROM rows WHERE depth = 3
)
SELECT org_unit_id, depth, registrations::DOUBLE AS registrations, prior_year_visits::DOUBLE AS prior_year_visits,
       target::DOUBLE AS target, ROUND(100.0 * CAST(registrations AS DOUBLE) / NULLIF(CAST(target AS DOUBLE), 0), 1) AS achievement,
       (registrations = 0 AND prior_year_visits = 0) AS empty
FROM body
