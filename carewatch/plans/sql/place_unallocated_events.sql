-- Unplaced events with the one facility that the enrollment's other events name, if there is exactly one.
WITH RECURSIVE walk(org_unit_id, depth) AS (
  SELECT DISTINCT org_unit_id, 1 FROM org_units WHERE parent_id IS NULL
  UNION ALL SELECT u.org_unit_id, w.depth + 1 FROM (SELECT DISTINCT org_unit_id, parent_id FROM org_units) u JOIN walk w ON u.parent_id = w.org_unit_id
), known AS (
  SELECT enrollment_id, list(DISTINCT org_unit_id) AS units FROM program_events
  WHERE org_unit_id IN (SELECT org_unit_id FROM walk JOIN org_units USING (org_unit_id) WHERE depth = 5 AND NOT is_unallocated)
  GROUP BY enrollment_id
)
SELECT DISTINCT e.event_id, e.enrollment_id,
       CASE WHEN k.units IS NULL THEN 'none' WHEN len(k.units) = 1 THEN 'placed' ELSE 'several' END AS outcome,
       CASE WHEN len(k.units) = 1 THEN k.units[1] END AS org_unit_id
FROM program_events e LEFT JOIN known k USING (enrollment_id)
WHERE e.org_unit_id IN (SELECT org_unit_id FROM org_units WHERE is_unallocated)
