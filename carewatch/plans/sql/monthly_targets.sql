-- Registrations and target for the twelve months before July 2020, below the root's children.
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
below AS (SELECT org_unit_id FROM tree WHERE depth >= 2),
months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2019-07-01', DATE '2020-06-01', INTERVAL 1 MONTH) g(m)),
sums AS (
  SELECT CAST(date_trunc('month', period_start) AS DATE) AS month,
         SUM(CASE WHEN metric = 'registrations' THEN TRY_CAST(trim(value) AS DECIMAL(38,6)) END) AS registrations,
         SUM(CASE WHEN metric = 'target_prior_year_first_visits' THEN TRY_CAST(trim(value) AS DECIMAL(38,6)) END) AS target
  FROM metric_values WHERE org_unit_id IN (SELECT org_unit_id FROM below)
    AND period_start >= DATE '2019-07-01' AND period_start < DATE '2020-07-01'
  GROUP BY 1
)
SELECT m.month, COALESCE(s.registrations, 0)::DOUBLE AS registrations, COALESCE(s.target, 0)::DOUBLE AS target
FROM months m LEFT JOIN sums s USING (month)
