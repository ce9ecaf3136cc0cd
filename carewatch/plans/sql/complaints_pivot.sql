-- Complaint events July 2019 - June 2020 by province name, district name, year and month.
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
  WHERE stage = 'helpdesk' AND event_ts >= TIMESTAMP '2019-07-01' AND event_ts < TIMESTAMP '2020-07-01'
    AND event_id IN (SELECT event_id FROM event_values WHERE field = 'helpdesk_type' AND lower(value) LIKE '%complaint%')
)
SELECT p.name AS province, d.name AS district, year(ev.event_ts)::INT AS year, month(ev.event_ts)::INT AS month,
       strftime(ev.event_ts, '%B') AS month_name, COUNT(*)::BIGINT AS complaints
FROM ev LEFT JOIN tree t USING (org_unit_id)
LEFT JOIN org_units p ON p.org_unit_id = t.path[2]
LEFT JOIN org_units d ON d.org_unit_id = t.path[3]
GROUP BY ALL
