-- Compliments, complaints, satisfaction and warning for depths 1-3 (as_of 2020-07-15).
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
  WHERE metric IN ('compliments', 'complaints') AND period_start >= DATE '2014-08-01' AND period_start < DATE '2020-07-01' AND TRY_CAST(trim(value) AS DECIMAL(38,6)) IS NOT NULL),
sums AS (SELECT a.ancestor_id AS org_unit_id, SUM(CASE WHEN f.metric = 'compliments' THEN f.num END) AS compliments, COUNT(CASE WHEN f.metric = 'compliments' THEN 1 END) AS compliments_rows, SUM(CASE WHEN f.metric = 'complaints' THEN f.num END) AS complaints, COUNT(CASE WHEN f.metric = 'complaints' THEN 1 END) AS complaints_rows
  FROM facts f JOIN anc a ON a.org_unit_id = f.org_unit_id GROUP BY a.ancestor_id),
rows AS (
  SELECT t.org_unit_id, t.depth, COALESCE(s.compliments, 0) AS compliments, COALESCE(s.complaints, 0) AS complaints,
         COALESCE(s.compliments_rows, 0) AS c1, COALESCE(s.complaints_rows, 0) AS c2
  FROM tree t LEFT JOIN sums s USING (org_unit_id) WHERE t.depth BETWEEN 1 AND 3
)
SELECT org_unit_id, depth::INT AS depth, compliments::DOUBLE AS compliments, complaints::DOUBLE AS complaints,
       COALESCE(ROUND(100.0 * CAST(compliments AS DOUBLE) / NULLIF(CAST((compliments + complaints) AS DOUBLE), 0), 1), 0) AS satisfaction,
       CASE WHEN c1 > 0 AND c2 > 0 THEN complaints >= compliments END AS warning
FROM rows
