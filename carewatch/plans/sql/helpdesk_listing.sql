-- Helpdesk compliment events from 2014-08-01 to before 2020-07-01, numbered by time and id.
WITH single AS (
  SELECT event_id, field, CASE WHEN COUNT(*) = COUNT(value) AND MIN(value) = MAX(value) THEN MIN(value) END AS value
  FROM event_values GROUP BY event_id, field
),
ev AS (
  SELECT DISTINCT event_id, org_unit_id, event_ts FROM program_events
  WHERE stage = 'helpdesk' AND event_ts >= TIMESTAMP '2014-08-01' AND event_ts < TIMESTAMP '2020-07-01'
    AND event_id IN (SELECT event_id FROM event_values WHERE field = 'helpdesk_type' AND lower(value) LIKE '%compliment%')
),
f AS (
  SELECT ev.*, 
    (SELECT value FROM single s WHERE s.event_id = ev.event_id AND field = 'helpdesk_category') AS helpdesk_category,
    (SELECT value FROM single s WHERE s.event_id = ev.event_id AND field = 'helpdesk_message') AS helpdesk_message,
    (SELECT value FROM single s WHERE s.event_id = ev.event_id AND field = 'helpdesk_type') AS helpdesk_type,
    (SELECT value FROM single s WHERE s.event_id = ev.event_id AND field = 'helpdesk_operator') AS helpdesk_operator,
    (SELECT value FROM single s WHERE s.event_id = ev.event_id AND field = 'response_date') AS response_date
  FROM ev
)
SELECT row_number() OVER (ORDER BY event_ts, event_id)::BIGINT AS row_no, event_id, CAST(event_ts AS DATE) AS event_date,
       o.name AS unit_name, helpdesk_category, helpdesk_message, helpdesk_type, helpdesk_operator,
       CAST(ceil(abs(epoch_us(TRY_CAST(CASE WHEN regexp_full_match(response_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.0)?')
                                          THEN response_date END AS TIMESTAMP)) - epoch_us(event_ts)) / 86400000000.0) AS BIGINT) AS response_days
FROM f LEFT JOIN org_units o USING (org_unit_id)
