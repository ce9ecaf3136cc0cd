-- Distinct phone values and holders, overall and per programme.
WITH p AS (SELECT entity_id, value FROM person_attributes WHERE attribute = 'phone' AND value IS NOT NULL),
scoped AS (
  SELECT 'all' AS scope, entity_id, value FROM p
  UNION ALL
  SELECT e.program, p.entity_id, p.value FROM p
  JOIN (SELECT DISTINCT entity_id, program FROM enrollments WHERE program IN ('mother', 'nurse')) e USING (entity_id)
),
scopes(scope) AS (VALUES ('all'), ('mother'), ('nurse'))
SELECT s.scope, COUNT(DISTINCT c.value)::BIGINT AS phones, COUNT(DISTINCT c.entity_id)::BIGINT AS people
FROM scopes s LEFT JOIN scoped c USING (scope) GROUP BY s.scope
