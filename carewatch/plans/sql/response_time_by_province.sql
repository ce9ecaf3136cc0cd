-- Helpdesk events, answered events and mean response days per depth-2 unit and month.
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
resp AS (
  SELECT event_id, TRY_CAST(CASE WHEN regexp_full_match(MIN(value), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.0)?')
                                  THEN MIN(value) END AS TIMESTAMP) AS rts
  FROM event_values WHERE field = 'response_date' GROUP BY event_id HAVING COUNT(DISTINCT value) = 1
),
ev AS (SELECT DISTINCT event_id, org_unit_id, event_ts FROM program_events WHERE stage = 'helpdesk' AND event_ts IS NOT NULL),
d AS (SELECT t.path[2] AS org_unit_id, CAST(date_trunc('month', ev.event_ts) AS DATE) AS month,
             CAST(ceil(abs(epoch_us(r.rts) - epoch_us(ev.event_ts)) / 86400000000.0) AS BIGINT) AS days
      FROM ev JOIN tree t USING (org_unit_id) LEFT JOIN resp r USING (event_id) WHERE t.depth >= 2)
SELECT org_unit_id, month, COUNT(*)::BIGINT AS events, COUNT(days)::BIGINT AS answered, AVG(days)::DOUBLE AS mean_days
FROM d GROUP BY ALL
