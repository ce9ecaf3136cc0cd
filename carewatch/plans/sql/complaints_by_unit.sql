-- Complaint events January-June 2020 per depth-2 ancestor and month.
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
ev AS (
  SELECT DISTINCT event_id, org_unit_id, event_ts FROM program_events
  WHERE stage = 'helpdesk' AND event_ts >= TIMESTAMP '2020-01-01' AND event_ts < TIMESTAMP '2020-07-01'
    AND event_id IN (SELECT event_id FROM event_values WHERE field = 'helpdesk_type' AND lower(value) LIKE '%complaint%')
)
SELECT t.path[2] AS org_unit_id, o.name AS unit_name, CAST(date_trunc('month', ev.event_ts) AS DATE) AS month,
       COUNT(*)::BIGINT AS complaints
FROM ev JOIN tree t USING (org_unit_id) JOIN org_units o ON o.org_unit_id = t.path[2]
WHERE t.depth >= 2
GROUP BY ALL
