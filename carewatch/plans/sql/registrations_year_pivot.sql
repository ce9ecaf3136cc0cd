-- Stored registrations per depth-2 unit, one column per year 2014-2020 and a total.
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
f AS (SELECT org_unit_id, period_start, TRY_CAST(trim(value) AS DECIMAL(38,6)) AS num FROM metric_values
      WHERE metric = 'registrations' AND TRY_CAST(trim(value) AS DECIMAL(38,6)) IS NOT NULL),
agg AS (SELECT a.ancestor_id AS org_unit_id, SUM(CASE WHEN year(f.period_start) = 2014 THEN f.num END)::DOUBLE AS y2014, SUM(CASE WHEN year(f.period_start) = 2015 THEN f.num END)::DOUBLE AS y2015, SUM(CASE WHEN year(f.period_start) = 2016 THEN f.num END)::DOUBLE AS y2016, SUM(CASE WHEN year(f.period_start) = 2017 THEN f.num END)::DOUBLE AS y2017, SUM(CASE WHEN year(f.period_start) = 2018 THEN f.num END)::DOUBLE AS y2018, SUM(CASE WHEN year(f.period_start) = 2019 THEN f.num END)::DOUBLE AS y2019, SUM(CASE WHEN year(f.period_start) = 2020 THEN f.num END)::DOUBLE AS y2020, SUM(f.num) AS total
        FROM f JOIN anc a ON a.org_unit_id = f.org_unit_id GROUP BY 1)
SELECT t.org_unit_id, t.name, y2014, y2015, y2016, y2017, y2018, y2019, y2020, COALESCE(total, 0)::DOUBLE AS total
FROM tree t LEFT JOIN agg USING (org_unit_id) WHERE t.depth = 2
