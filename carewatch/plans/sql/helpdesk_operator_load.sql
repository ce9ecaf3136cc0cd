-- Helpdesk events with a time, answered events and mean response days per operator and month.
WITH single AS (
  SELECT event_id, CASE WHEN COUNT(*) = COUNT(value) AND MIN(value) = MAX(value) THEN MIN(value) END AS operator
  FROM event_values WHERE field = 'helpdesk_operator' GROUP BY event_id
),
resp AS (
  SELECT event_id, TRY_CAST(CASE WHEN regexp_full_match(MIN(value), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.0)?')
                                  THEN MIN(value) END AS TIMESTAMP) AS rts
  FROM event_values WHERE field = 'response_date' GROUP BY event_id HAVING COUNT(DISTINCT value) = 1
),
ev AS (SELECT DISTINCT event_id, event_ts FROM program_events WHERE stage = 'helpdesk' AND event_ts IS NOT NULL),
d AS (SELECT s.operator, CAST(date_trunc('month', ev.event_ts) AS DATE) AS month,
             CAST(ceil(abs(epoch_us(r.rts) - epoch_us(ev.event_ts)) / 86400000000.0) AS BIGINT) AS days
      FROM ev LEFT JOIN single s USING (event_id) LEFT JOIN resp r USING (event_id))
SELECT operator, month, COUNT(*)::BIGINT AS events, COUNT(days)::BIGINT AS answered, AVG(days)::DOUBLE AS mean_days
FROM d GROUP BY ALL
