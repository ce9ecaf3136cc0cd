-- Depth, root-to-unit path and l1..l5 of every unit; null for units whose chain misses the root.
WITH RECURSIVE u AS (SELECT org_unit_id, parent_id FROM org_units),
walk(org_unit_id, path) AS (
  SELECT org_unit_id, [org_unit_id] FROM u WHERE parent_id IS NULL
  UNION ALL
  SELECT u.org_unit_id, list_append(w.path, u.org_unit_id)
  FROM u JOIN walk w ON u.parent_id = w.org_unit_id
  WHERE NOT list_contains(w.path, u.org_unit_id)
)
SELECT u.org_unit_id, len(w.path)::INT AS depth, w.path, w.path[1] AS l1, w.path[2] AS l2, w.path[3] AS l3,
       w.path[4] AS l4, w.path[5] AS l5
FROM u LEFT JOIN walk w USING (org_unit_id)
