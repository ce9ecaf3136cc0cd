-- Unusable values of the checked fields by field and reason.
WITH v AS (
  SELECT event_id, field, value,
    CASE WHEN field IN ('due_date', 'birth_date')
              THEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(value AS DATE) IS NOT NULL
         WHEN field = 'opt_out_reason' THEN value IN ('1', '2', '3', '4', '5', '6')
         WHEN field = 'nurse_opt_out_reason' THEN value IN ('1', '2', '3', '4', '5', '6', '7', '8', 'Miscarriage',
              'Stillborn', 'Baby Loss', 'Not Useful', 'Other', 'Unknown', 'Job Change', 'Number Change')
         ELSE value IN ('0', '1', '2', '3') END AS ok
  FROM event_values
  WHERE field IN ('due_date', 'birth_date', 'opt_out_reason', 'nurse_opt_out_reason', 'rating_cleanliness',
                  'rating_friendliness', 'rating_privacy', 'rating_waiting_feel', 'rating_waiting_length')
),
r AS (SELECT *, CASE WHEN value IS NULL THEN 'null' WHEN value = '0000-00-00' THEN 'sentinel'
                     WHEN trim(value) = '' THEN 'empty' WHEN NOT ok THEN 'invalid' END AS reason FROM v)
SELECT field, reason, COUNT(*)::BIGINT AS rows, COUNT(DISTINCT event_id)::BIGINT AS events, MIN(value) AS example
FROM r WHERE reason IS NOT NULL GROUP BY ALL
