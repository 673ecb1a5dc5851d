-- Typed published dose rows.
SELECT municipality_code, scope, date, dose_vaccine, n_cases FROM (SELECT *, CASE WHEN regexp_full_match(vaccine_application_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(vaccine_application_date, '%m/%d/%Y')::DATE END AS date FROM dose_daily)
