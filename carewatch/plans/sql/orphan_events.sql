-- Events without enrollment, person, unit or time, per stage.
WITH ev AS (SELECT DISTINCT event_id, enrollment_id, stage, org_unit_id, event_ts FROM program_events)
SELECT ev.stage, COUNT(*)::BIGINT AS events,
       COUNT(*) FILTER (WHERE e.enrollment_id IS NULL)::BIGINT AS no_enrollment,
       COUNT(*) FILTER (WHERE e.enrollment_id IS NOT NULL AND p.entity_id IS NULL)::BIGINT AS no_person,
       COUNT(*) FILTER (WHERE o.org_unit_id IS NULL)::BIGINT AS no_unit,
       COUNT(*) FILTER (WHERE ev.event_ts IS NULL)::BIGINT AS no_time
FROM ev LEFT JOIN enrollments e USING (enrollment_id)
LEFT JOIN persons p ON p.entity_id = e.entity_id
LEFT JOIN org_units o ON o.org_unit_id = ev.org_unit_id
GROUP BY ev.stage
