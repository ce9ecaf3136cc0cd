-- One row per distinct event.
SELECT DISTINCT event_id, enrollment_id, stage, org_unit_id, event_ts, created_ts FROM program_events
