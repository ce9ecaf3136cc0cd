-- Rating answers and satisfied share per question and month, from events of [2014-08-01, 2020-07-15).
WITH ev AS (SELECT DISTINCT event_id, event_ts FROM program_events
            WHERE stage = 'service_rating' AND event_ts >= TIMESTAMP '2014-08-01' AND event_ts < TIMESTAMP '2020-07-15'),
ans AS (
  SELECT event_id, field AS question, MIN(value) AS answer FROM event_values
  WHERE field IN ('rating_cleanliness', 'rating_friendliness', 'rating_privacy', 'rating_waiting_feel', 'rating_waiting_length')
  GROUP BY event_id, field HAVING COUNT(*) = COUNT(value) AND MIN(value) = MAX(value) AND MIN(value) IN ('0', '1', '2', '3')
),
j AS (SELECT a.question, CAST(date_trunc('month', ev.event_ts) AS DATE) AS month, a.answer FROM ev JOIN ans a USING (event_id))
SELECT question, month, COUNT(*)::BIGINT AS answers, COUNT(*) FILTER (WHERE answer IN ('2', '3'))::BIGINT AS satisfied,
       COALESCE(ROUND(100.0 * COUNT(*) FILTER (WHERE answer IN ('2', '3')) / COUNT(*), 1), 0) AS share
FROM j GROUP BY ALL
