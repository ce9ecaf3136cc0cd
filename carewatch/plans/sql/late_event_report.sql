-- Events per stage and month of event time; late when received more than 30 days after.
WITH ev AS (SELECT DISTINCT event_id, stage, event_ts, created_ts FROM program_events WHERE event_ts IS NOT NULL),
d AS (SELECT stage, CAST(date_trunc('month', event_ts) AS DATE) AS month, epoch_us(created_ts) - epoch_us(event_ts) AS us FROM ev)
SELECT stage, month, COUNT(*)::BIGINT AS events, COUNT(*) FILTER (WHERE us > 30 * 86400000000)::BIGINT AS late,
       GREATEST(MAX(floor(us / 86400000000.0)), 0)::BIGINT AS max_delay_days
FROM d GROUP BY ALL
