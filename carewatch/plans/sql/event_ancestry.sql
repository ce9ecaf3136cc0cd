-- Helpdesk events with the stored names of their unit's ancestors by depth.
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
anc AS (SELECT org_unit_id, UNNEST(path) AS ancestor_id FROM tree)
SELECT DISTINCT ev.event_id, CAST(ev.event_ts AS DATE) AS event_date, ev.org_unit_id,
       (SELECT name FROM org_units WHERE org_unit_id = t.path[1]) AS level1_name,
       (SELECT name FROM org_units WHERE org_unit_id = t.path[2]) AS level2_name,
       (SELECT name FROM org_units WHERE org_unit_id = t.path[3]) AS level3_name,
       (SELECT name FROM org_units WHERE org_unit_id = t.path[4]) AS level4_name,
       (SELECT name FROM org_units WHERE org_unit_id = t.path[5]) AS level5_name
FROM program_events ev LEFT JOIN tree t USING (org_unit_id)
WHERE ev.stage = 'helpdesk'
