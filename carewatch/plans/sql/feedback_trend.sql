-- Compliment and complaint events per month, January to June 2020.
WITH months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2020-01-01', DATE '2020-06-01', INTERVAL 1 MONTH) g(m)),
kinds(kind) AS (VALUES ('compliment'), ('complaint')),
ev AS (SELECT DISTINCT event_id, CAST(date_trunc('month', event_ts) AS DATE) AS month FROM program_events
       WHERE stage = 'helpdesk' AND event_ts >= TIMESTAMP '2020-01-01' AND event_ts < TIMESTAMP '2020-07-01'),
hits AS (SELECT k.kind, ev.month FROM ev, kinds k
         WHERE ev.event_id IN (SELECT event_id FROM event_values WHERE field = 'helpdesk_type'
                               AND lower(value) LIKE '%' || k.kind || '%'))
SELECT k.kind, m.month, (SELECT COUNT(*) FROM hits h WHERE h.kind = k.kind AND h.month = m.month)::BIGINT AS events
FROM kinds k, months m
