-- Events holding one field in several rows.
SELECT event_id, field, COUNT(*)::BIGINT AS rows, COUNT(DISTINCT value)::BIGINT AS distinct_values,
       (COUNT(DISTINCT value) + MAX(CASE WHEN value IS NULL THEN 1 ELSE 0 END)) > 1 AS conflict
FROM event_values GROUP BY event_id, field HAVING COUNT(*) > 1
