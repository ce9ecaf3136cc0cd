-- Events per stage and field: with a value, blank, missing and repeated.
WITH ev AS (SELECT DISTINCT event_id, stage FROM program_events),
per_stage AS (SELECT stage, COUNT(*) AS events FROM ev GROUP BY stage),
pe AS (SELECT event_id, field, COUNT(*) AS n, MAX(CASE WHEN trim(value) <> '' THEN 1 ELSE 0 END) AS has_value
       FROM event_values GROUP BY event_id, field),
held AS (SELECT ev.stage, pe.field, COUNT(*) FILTER (WHERE has_value = 1) AS with_value,
                COUNT(*) FILTER (WHERE has_value = 0) AS blank, COUNT(*) FILTER (WHERE n > 1) AS repeated
         FROM pe JOIN ev USING (event_id) GROUP BY ALL)
SELECT h.stage, h.field, p.events::BIGINT AS events, h.with_value::BIGINT AS with_value, h.blank::BIGINT AS blank,
       (p.events - h.with_value - h.blank)::BIGINT AS missing, h.repeated::BIGINT AS repeated
FROM held h JOIN per_stage p USING (stage)
