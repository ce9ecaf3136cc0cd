-- Provincial and facility nurse registrations for depths 2-5 with shares of the parent
-- (as_of 2020-07-15, hide_zero).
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
  WHERE metric IN ('nurse_registrations_provincial', 'nurse_registrations_facility') AND period_start >= DATE '2016-01-01' AND period_start <= DATE '2020-07-15' AND TRY_CAST(trim(value) AS DECIMAL(38,6)) IS NOT NULL),
sums AS (SELECT a.ancestor_id AS org_unit_id, SUM(CASE WHEN f.metric = 'nurse_registrations_provincial' THEN f.num END) AS provincial, COUNT(CASE WHEN f.metric = 'nurse_registrations_provincial' THEN 1 END) AS provincial_rows, SUM(CASE WHEN f.metric = 'nurse_registrations_facility' THEN f.num END) AS facility, COUNT(CASE WHEN f.metric = 'nurse_registrations_facility' THEN 1 END) AS facility_rows
  FROM facts f JOIN anc a ON a.org_unit_id = f.org_unit_id GROUP BY a.ancestor_id),
rows AS (
  SELECT t.org_unit_id, t.depth, t.parent_id, COALESCE(s.provincial, 0) AS provincial, COALESCE(s.facility, 0) AS facility,
         COALESCE(s.provincial, 0) + COALESCE(s.facility, 0) AS total
  FROM tree t LEFT JOIN sums s USING (org_unit_id)
)
SELECT r.org_unit_id, r.depth::INT AS depth, r.provincial::DOUBLE AS provincial, r.facility::DOUBLE AS facility,
       r.total::DOUBLE AS total, COALESCE(ROUND(100.0 * CAST(r.provincial AS DOUBLE) / NULLIF(CAST(p.provincial AS DOUBLE), 0), 0), 0) AS provincial_share,
       COALESCE(ROUND(100.0 * CAST(r.facility AS DOUBLE) / NULLIF(CAST(p.facility AS DOUBLE), 0), 0), 0) AS facility_share, COALESCE(ROUND(100.0 * CAST(r.total AS DOUBLE) / NULLIF(CAST(p.total AS DOUBLE), 0), 0), 0) AS total_share
FROM rows r LEFT JOIN rows p ON p.org_unit_id = r.parent_id
WHERE r.depth BETWEEN 2 AND 5 AND NOT (r.depth = 5 AND r.total = 0)
