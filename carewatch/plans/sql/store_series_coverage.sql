-- Stored rows, units, date span, deleted and unusable rows per series of the catalog or the store.
WITH s AS (SELECT metric, category, COUNT(*) AS rows, COUNT(DISTINCT org_unit_id) AS units, MIN(period_start) AS first,
                  MAX(period_start) AS last, COUNT(*) FILTER (WHERE deleted) AS deleted,
                  COUNT(*) FILTER (WHERE TRY_CAST(trim(value) AS DECIMAL(38,6)) IS NULL) AS unusable
           FROM metric_values GROUP BY ALL),
c AS (SELECT DISTINCT metric, category FROM metric_catalog)
SELECT COALESCE(c.metric, s.metric) AS metric, COALESCE(c.category, s.category) AS category, c.metric IS NOT NULL AS in_catalog,
       COALESCE(s.rows, 0)::BIGINT AS rows, COALESCE(s.units, 0)::BIGINT AS units, s.first, s.last,
       COALESCE(s.deleted, 0)::BIGINT AS deleted, COALESCE(s.unusable, 0)::BIGINT AS unusable
FROM c FULL OUTER JOIN s ON c.metric = s.metric AND c.category = s.category
