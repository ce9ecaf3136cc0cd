-- Direct successions of events within enrollments, the first after null and the last before null.
WITH ev AS (
  SELECT DISTINCT event_id, enrollment_id, stage, event_ts FROM program_events WHERE event_ts IS NOT NULL
), s AS (
  SELECT enrollment_id, lag(stage) OVER w AS from_stage, stage AS to_stage, epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) AS us
  FROM ev WINDOW w AS (PARTITION BY enrollment_id ORDER BY event_ts, event_id)
  UNION ALL
  SELECT enrollment_id, arg_max(stage, (event_ts, event_id)), NULL, NULL FROM ev GROUP BY enrollment_id
)
SELECT from_stage, to_stage, count(*) AS transitions, count(DISTINCT enrollment_id) AS enrollments, median(us) / 86400000000.0 AS median_days
FROM s GROUP BY from_stage, to_stage
