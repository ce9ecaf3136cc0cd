-- Events of five stages in 2019 per depth-2 unit and month, dense.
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
stages(stage) AS (VALUES ('registration'), ('chw_identification'), ('public_subscription'), ('opt_out'), ('helpdesk')),
months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2019-01-01', DATE '2019-12-01', INTERVAL 1 MONTH) g(m)),
ev AS (SELECT DISTINCT event_id, stage, org_unit_id, CAST(date_trunc('month', event_ts) AS DATE) AS month
       FROM program_events WHERE event_ts >= TIMESTAMP '2019-01-01' AND event_ts < TIMESTAMP '2020-01-01'),
counts AS (SELECT t.path[2] AS org_unit_id, ev.stage, ev.month, COUNT(*) AS n
           FROM ev JOIN tree t USING (org_unit_id) WHERE t.depth >= 2 GROUP BY ALL)
SELECT p.org_unit_id, s.stage, m.month, COALESCE(c.n, 0)::BIGINT AS events
FROM (SELECT org_unit_id FROM tree WHERE depth = 2) p CROSS JOIN stages s CROSS JOIN months m
LEFT JOIN counts c ON c.org_unit_id = p.org_unit_id AND c.stage = s.stage AND c.month = m.month
