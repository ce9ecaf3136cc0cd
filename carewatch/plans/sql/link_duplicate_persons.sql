-- Persons who reach each other through equal phones or nurse keys.
WITH RECURSIVE k AS (
  SELECT DISTINCT attribute, trim(value, E' \t\r\n') AS key, entity_id FROM person_attributes
  WHERE attribute IN ('phone', 'nurse_key') AND trim(value, E' \t\r\n') <> '' AND entity_id IN (SELECT entity_id FROM persons)
), pairs AS (
  SELECT DISTINCT x.entity_id AS a, y.entity_id AS b FROM k x JOIN k y USING (attribute, key) WHERE x.entity_id <> y.entity_id
), reach(a, b) AS (
  SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a
), g AS (
  SELECT p.entity_id, least(p.entity_id, min(r.b)) AS person_id FROM persons p LEFT JOIN reach r ON r.a = p.entity_id GROUP BY 1
), e AS (
  SELECT g.person_id, count(*) AS n FROM enrollments JOIN g USING (entity_id) GROUP BY 1
)
SELECT g.entity_id, g.person_id, count(*) OVER (PARTITION BY g.person_id) AS members, coalesce(e.n, 0) AS enrollments
FROM g LEFT JOIN e USING (person_id)
