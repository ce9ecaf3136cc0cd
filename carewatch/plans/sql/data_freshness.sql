-- Latest day before 2020-07-15 and later events, per reported stage.
WITH stages(stage) AS (VALUES ('registration'), ('chw_identification'), ('public_subscription'), ('opt_out'),
                              ('service_rating'), ('helpdesk'), ('nurse_registration'), ('nurse_opt_out')),
ev AS (SELECT DISTINCT event_id, stage, event_ts FROM program_events WHERE event_ts IS NOT NULL)
SELECT s.stage,
       COALESCE((SELECT MAX(CAST(event_ts AS DATE)) FROM ev WHERE ev.stage = s.stage AND event_ts < TIMESTAMP '2020-07-15'),
                DATE '1994-01-01') AS latest_day,
       (SELECT COUNT(DISTINCT event_id) FROM ev WHERE ev.stage = s.stage AND event_ts >= TIMESTAMP '2020-07-15')::BIGINT AS later_events
FROM stages s
