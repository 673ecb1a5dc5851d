-- First and later doses per area, scope and published day.
SELECT municipality_code, scope, date,
    sum(n_cases) FILTER (WHERE dose_vaccine = '1a dose')::BIGINT AS first_doses,
    sum(n_cases) FILTER (WHERE dose_vaccine <> '1a dose')::BIGINT AS later_doses
FROM (SELECT *, CASE WHEN regexp_full_match(vaccine_application_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(vaccine_application_date, '%m/%d/%Y')::DATE END AS date FROM dose_daily) GROUP BY ALL
