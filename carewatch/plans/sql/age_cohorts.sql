-- Registrations banded by the mother's age in days at the event.
WITH r AS (
  SELECT DISTINCT event_id, org_unit_id, CAST(event_ts AS DATE) AS day
  FROM program_events
  WHERE stage = 'registration' AND event_ts >= TIMESTAMP '2014-08-01' AND event_ts < TIMESTAMP '2020-07-15'
), sv AS (
  SELECT event_id, CASE WHEN count(*) = count(value) AND min(value) = max(value) THEN min(value) END AS value
  FROM event_values WHERE field = 'birth_date' GROUP BY event_id
), a AS (
  SELECT r.*, date_diff('day', TRY_CAST(sv.value AS DATE), r.day) AS a
  FROM r JOIN sv USING (event_id)
  WHERE regexp_full_match(sv.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(sv.value AS DATE) IS NOT NULL
)
SELECT CASE WHEN a < 6574 THEN 'age_under_18' WHEN a < 7305 THEN 'age_18_19' WHEN a < 9131 THEN 'age_20_24'
            WHEN a < 10957 THEN 'age_25_29' WHEN a < 12783 THEN 'age_30_34' ELSE 'age_35_plus' END AS metric,
       'default' AS category, 'day' AS period_type, day AS period_start, org_unit_id,
       CAST(count(*) AS BIGINT) AS value
FROM a GROUP BY ALL
