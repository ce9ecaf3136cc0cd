-- Window registrations per depth-2 unit and preferred language, with consent counts and shares.
WITH RECURSIVE u AS (SELECT org_unit_id, parent_id FROM org_units),
walk(org_unit_id, path) AS (
  SELECT org_unit_id, [org_unit_id] FROM u WHERE parent_id IS NULL
  UNION ALL
  SELECT u.org_unit_id, list_append(w.path, u.org_unit_id)
  FROM u JOIN walk w ON u.parent_id = w.org_unit_id
  WHERE NOT list_contains(w.path, u.org_unit_id)
),
regs AS (SELECT DISTINCT event_id, enrollment_id, org_unit_id FROM program_events
         WHERE stage = 'registration' AND event_ts >= TIMESTAMP '2014-03-29' AND event_ts < TIMESTAMP '2020-07-15'),
owner AS (SELECT DISTINCT enrollment_id, entity_id FROM enrollments),
lang AS (SELECT DISTINCT entity_id, NULLIF(lower(trim(value)), '') AS code FROM person_attributes WHERE attribute = 'language'),
cons AS (SELECT DISTINCT entity_id, lower(trim(value)) = 'true' AS yes FROM person_attributes WHERE attribute = 'consent'),
named AS (SELECT * FROM (VALUES ('english', 'en'), ('afrikaans', 'af'), ('zulu', 'zu'), ('isizulu', 'zu'),
                                ('xhosa', 'xh'), ('isixhosa', 'xh'), ('sesotho', 'st'), ('sotho', 'st'),
                                ('setswana', 'tn'), ('tswana', 'tn')) AS v(name, code)),
r AS (
  SELECT w.path[2] AS org_unit_id, COALESCE(nm.code, l.code, 'unknown') AS language, COALESCE(c.yes, false) AS yes
  FROM regs g
  JOIN walk w USING (org_unit_id)
  LEFT JOIN owner o USING (enrollment_id)
  LEFT JOIN lang l ON l.entity_id = o.entity_id
  LEFT JOIN cons c ON c.entity_id = o.entity_id
  LEFT JOIN named nm ON nm.name = l.code
  WHERE len(w.path) >= 2
),
agg AS (SELECT org_unit_id, language, COUNT(*) AS registrations, COUNT(*) FILTER (WHERE yes) AS consented
        FROM r GROUP BY ALL)
SELECT org_unit_id, language, registrations::BIGINT AS registrations, consented::BIGINT AS consented,
       ROUND(100.0 * registrations::DECIMAL(38,6) / SUM(registrations) OVER (PARTITION BY org_unit_id), 1)::DOUBLE AS share
FROM agg
