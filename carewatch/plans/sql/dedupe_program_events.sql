-- One row per event with its number of copies (the latest received version when copies differ).
SELECT event_id, arg_max(enrollment_id, (created_ts, -org_unit_id)) AS enrollment_id,
       arg_max(stage, (created_ts, -org_unit_id)) AS stage, arg_max(org_unit_id, (created_ts, -org_unit_id)) AS org_unit_id,
       arg_max(event_ts, (created_ts, -org_unit_id)) AS event_ts, MAX(created_ts) AS created_ts, COUNT(*)::BIGINT AS copies
FROM program_events GROUP BY event_id
