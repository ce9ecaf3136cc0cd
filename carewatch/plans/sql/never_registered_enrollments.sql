-- Enrollments with CHW or public events and no registration event at any time.
WITH ev AS (SELECT DISTINCT event_id, enrollment_id, stage, event_ts FROM program_events
            WHERE stage IN ('registration', 'chw_identification', 'public_subscription'))
SELECT enrollment_id, COUNT(*) FILTER (WHERE stage = 'chw_identification')::BIGINT AS chw_events,
       COUNT(*) FILTER (WHERE stage = 'public_subscription')::BIGINT AS public_events,
       MIN(event_ts) FILTER (WHERE stage <> 'registration') AS first_ts
FROM ev GROUP BY enrollment_id HAVING COUNT(*) FILTER (WHERE stage = 'registration') = 0
