-- Phone numbers and nurse keys (trimmed text) held by more than one person, with the stored forms
-- behind each and how many holders have a mother or a nurse enrollment.
WITH h AS (
  SELECT attribute, trim(value) AS value, value AS form, entity_id FROM person_attributes
  WHERE attribute IN ('phone', 'nurse_key') AND trim(value) <> ''
),
prog AS (
  SELECT entity_id, bool_or(program = 'mother') AS mother, bool_or(program = 'nurse') AS nurse
  FROM enrollments WHERE entity_id IS NOT NULL GROUP BY entity_id
),
people AS (
  SELECT h.attribute, h.value, COUNT(DISTINCT h.entity_id) AS people,
         COUNT(DISTINCT CASE WHEN p.mother THEN h.entity_id END) AS mothers,
         COUNT(DISTINCT CASE WHEN p.nurse THEN h.entity_id END) AS nurses,
         COUNT(DISTINCT h.form) AS forms
  FROM h LEFT JOIN prog p USING (entity_id)
  GROUP BY h.attribute, h.value
)
SELECT attribute, value, people::BIGINT AS people, forms::BIGINT AS forms, mothers::BIGINT AS mothers,
       nurses::BIGINT AS nurses
FROM people WHERE people > 1
