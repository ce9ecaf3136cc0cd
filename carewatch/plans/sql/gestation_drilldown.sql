-- Gestation bands below the lowest-id regular province, with that province's median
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
root AS (SELECT MIN(org_unit_id) AS id FROM tree WHERE depth = 2 AND NOT is_unallocated),
facts AS (SELECT metric, org_unit_id, TRY_CAST(trim(value) AS DECIMAL(38,6)) AS num FROM metric_values
  WHERE metric IN ('gestation_low', 'gestation_mid', 'gestation_high') AND period_start >= DATE '2014-09-01' AND period_start < DATE '2020-07-01' AND TRY_CAST(trim(value) AS DECIMAL(38,6)) IS NOT NULL),
sums AS (SELECT a.ancestor_id AS org_unit_id, SUM(CASE WHEN f.metric = 'gestation_low' THEN f.num END) AS low, COUNT(CASE WHEN f.metric = 'gestation_low' THEN 1 END) AS low_rows, SUM(CASE WHEN f.metric = 'gestation_mid' THEN f.num END) AS mid, COUNT(CASE WHEN f.metric = 'gestation_mid' THEN 1 END) AS mid_rows, SUM(CASE WHEN f.metric = 'gestation_high' THEN f.num END) AS high, COUNT(CASE WHEN f.metric = 'gestation_high' THEN 1 END) AS high_rows
  FROM facts f JOIN anc a ON a.org_unit_id = f.org_unit_id GROUP BY a.ancestor_id),
rows AS (
  SELECT t.org_unit_id, t.depth, COALESCE(s.low, 0) AS low, COALESCE(s.mid, 0) AS mid, COALESCE(s.high, 0) AS high,
         COALESCE(s.low_rows, 0) AS low_rows
  FROM tree t LEFT JOIN sums s USING (org_unit_id)
  WHERE t.depth BETWEEN 3 AND 5 AND list_contains(t.path, (SELECT id FROM root))
    AND NOT (t.depth = 5 AND COALESCE(s.low, 0) + COALESCE(s.mid, 0) + COALESCE(s.high, 0) = 0)
),
med AS (SELECT CAST(COALESCE(MAX(low), 0) AS DOUBLE) AS ml, CAST(COALESCE(MAX(mid), 0) AS DOUBLE) AS mm,
               CAST(COALESCE(MAX(high), 0) AS DOUBLE) AS mh
        FROM sums WHERE org_unit_id = (SELECT id FROM root))
SELECT r.org_unit_id, r.depth::INT AS depth, r.low::DOUBLE AS low, r.mid::DOUBLE AS mid, r.high::DOUBLE AS high,
       ROUND(100.0 * CAST(r.low AS DOUBLE) / NULLIF(CAST((r.low + r.mid + r.high) AS DOUBLE), 0), 1) AS low_share,
       ROUND(100.0 * CAST(r.mid AS DOUBLE) / NULLIF(CAST((r.low + r.mid + r.high) AS DOUBLE), 0), 1) AS mid_share,
       ROUND(100.0 * CAST(r.high AS DOUBLE) / NULLIF(CAST((r.low + r.mid + r.high) AS DOUBLE), 0), 1) AS high_share,
       CASE WHEN r.low_rows > 0 THEN (r.mid + r.high) > r.low END AS warning,
       CASE WHEN m.ml >= (m.ml + m.mm + m.mh + 1) / 2.0 THEN 'low'
            WHEN m.ml + m.mm >= (m.ml + m.mm + m.mh + 1) / 2.0 THEN 'mid'
            WHEN m.ml + m.mm + m.mh >= (m.ml + m.mm + m.mh + 1) / 2.0 THEN 'high' END AS median_band,
       CASE WHEN m.ml < (m.ml + m.mm + m.mh + 1) / 2.0 AND m.ml + m.mm >= (m.ml + m.mm + m.mh + 1) / 2.0
            THEN ROUND(21 + 1.2 * ((m.ml + m.mm + m.mh + 1) / 2.0 - m.ml) / m.mm, 1) END AS median_weeks
FROM rows r, med m
