-- The newest export of each event, its cells found by header name.
WITH x AS (
  SELECT grid_id, report, exported_ts, names, i AS position, rows[i] AS r,
         list_transform(headers, lambda h: h.name) AS h
  FROM (SELECT *, unnest(range(1, len(rows) + 1)) AS i FROM exported_grids)
), c AS (
  SELECT grid_id, report, exported_ts, names, position,
         r[list_position(h, 'psi')] AS event_uid, r[list_position(h, 'eventdate')] AS event_date,
         r[list_position(h, 'ou')] AS unit_uid, r[list_position(h, 'ouname')] AS ouname,
         r[list_position(h, 'helpdesk_type')] AS helpdesk_type, r[list_position(h, 'helpdesk_category')] AS helpdesk_category,
         r[list_position(h, 'helpdesk_operator')] AS helpdesk_operator, r[list_position(h, 'helpdesk_message')] AS helpdesk_message,
         r[list_position(h, 'response_date')] AS response_date, r[list_position(h, 'due_date')] AS due_date,
         r[list_position(h, 'birth_date')] AS birth_date
  FROM x
), n AS (
  SELECT * FROM c WHERE trim(event_uid) <> ''
  QUALIFY row_number() OVER (PARTITION BY event_uid ORDER BY exported_ts DESC, grid_id DESC, position DESC) = 1
)
SELECT event_uid, grid_id, report,
       CASE WHEN regexp_full_match(event_date, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.0)?)?') THEN try_cast(left(event_date, 10) AS DATE) END AS event_date,
       unit_uid, coalesce(list_filter(names, lambda e: e.key = unit_uid)[1].value, ouname) AS unit_name,
       nullif(helpdesk_type, '') AS helpdesk_type, nullif(helpdesk_category, '') AS helpdesk_category,
       nullif(helpdesk_operator, '') AS helpdesk_operator, nullif(helpdesk_message, '') AS helpdesk_message,
       CASE WHEN regexp_full_match(response_date, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.0)?)?') THEN try_cast(left(response_date, 10) AS DATE) END AS response_date,
       CASE WHEN regexp_full_match(due_date, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.0)?)?') THEN try_cast(left(due_date, 10) AS DATE) END AS due_date,
       CASE WHEN regexp_full_match(birth_date, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.0)?)?') THEN try_cast(left(birth_date, 10) AS DATE) END AS birth_date
FROM n
