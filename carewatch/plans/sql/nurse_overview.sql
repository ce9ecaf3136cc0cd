-- Nurse totals stored from 2015-01-01 to before 2020-07-15, and the latest nurse registration day.
SELECT COALESCE(SUM(CASE WHEN metric = 'nurse_registrations_national' THEN TRY_CAST(trim(value) AS DECIMAL(38,6)) END), 0)::DOUBLE AS national, COALESCE(SUM(CASE WHEN metric = 'nurse_registrations_provincial' THEN TRY_CAST(trim(value) AS DECIMAL(38,6)) END), 0)::DOUBLE AS provincial,
       COALESCE(SUM(CASE WHEN metric = 'nurse_registrations_facility' THEN TRY_CAST(trim(value) AS DECIMAL(38,6)) END), 0)::DOUBLE AS facility,
       (COALESCE(SUM(CASE WHEN metric = 'nurse_registrations_national' THEN TRY_CAST(trim(value) AS DECIMAL(38,6)) END), 0) + COALESCE(SUM(CASE WHEN metric = 'nurse_registrations_provincial' THEN TRY_CAST(trim(value) AS DECIMAL(38,6)) END), 0) + COALESCE(SUM(CASE WHEN metric = 'nurse_registrations_facility' THEN TRY_CAST(trim(value) AS DECIMAL(38,6)) END), 0))::DOUBLE AS total,
       COALESCE(SUM(CASE WHEN metric = 'nurse_opt_outs' THEN TRY_CAST(trim(value) AS DECIMAL(38,6)) END), 0)::DOUBLE AS opt_outs,
       COALESCE(SUM(CASE WHEN metric = 'nurse_opt_outs_miscarriage' THEN TRY_CAST(trim(value) AS DECIMAL(38,6)) END), 0)::DOUBLE AS reason_1, COALESCE(SUM(CASE WHEN metric = 'nurse_opt_outs_stillborn' THEN TRY_CAST(trim(value) AS DECIMAL(38,6)) END), 0)::DOUBLE AS reason_2, COALESCE(SUM(CASE WHEN metric = 'nurse_opt_outs_baby_loss' THEN TRY_CAST(trim(value) AS DECIMAL(38,6)) END), 0)::DOUBLE AS reason_3, COALESCE(SUM(CASE WHEN metric = 'nurse_opt_outs_not_useful' THEN TRY_CAST(trim(value) AS DECIMAL(38,6)) END), 0)::DOUBLE AS reason_4, COALESCE(SUM(CASE WHEN metric = 'nurse_opt_outs_other' THEN TRY_CAST(trim(value) AS DECIMAL(38,6)) END), 0)::DOUBLE AS reason_5, COALESCE(SUM(CASE WHEN metric = 'nurse_opt_outs_unknown' THEN TRY_CAST(trim(value) AS DECIMAL(38,6)) END), 0)::DOUBLE AS reason_6, COALESCE(SUM(CASE WHEN metric = 'nurse_opt_outs_job_change' THEN TRY_CAST(trim(value) AS DECIMAL(38,6)) END), 0)::DOUBLE AS reason_7, COALESCE(SUM(CASE WHEN metric = 'nurse_opt_outs_number_change' THEN TRY_CAST(trim(value) AS DECIMAL(38,6)) END), 0)::DOUBLE AS reason_8,
       COALESCE((SELECT MAX(CAST(event_ts AS DATE)) FROM program_events
                 WHERE stage = 'nurse_registration' AND event_ts < TIMESTAMP '2020-07-15'), DATE '1994-01-01') AS latest_day
FROM metric_values WHERE period_start >= DATE '2015-01-01' AND period_start < DATE '2020-07-15'
