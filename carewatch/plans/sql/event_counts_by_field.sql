-- Helpdesk events with a time by month, unit and helpdesk category text.
WITH ev AS (SELECT DISTINCT event_id, org_unit_id, event_ts FROM program_events WHERE stage = 'helpdesk' AND event_ts IS NOT NULL),
v AS (SELECT DISTINCT event_id, value FROM event_values WHERE field = 'helpdesk_category')
SELECT CAST(date_trunc('month', ev.event_ts) AS DATE) AS month, ev.org_unit_id, v.value, COUNT(*)::BIGINT AS events
FROM ev LEFT JOIN v USING (event_id) GROUP BY ALL
