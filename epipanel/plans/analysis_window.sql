-- The panel in the analysis window, days numbered from 1.
WITH areas AS (
    SELECT municipality_code FROM case_daily UNION SELECT municipality_code FROM dose_daily
), days AS (
    SELECT municipality_code, unnest(generate_series(DATE '2021-01-03', DATE '2022-01-01', INTERVAL 1 DAY))::DATE AS date FROM areas
), deaths AS (
    SELECT municipality_code, onset AS date, sum(n_deaths) AS deaths FROM (SELECT DISTINCT ON (municipality_code, dt_sint) *, CASE WHEN regexp_full_match(dt_sint, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(dt_sint, '%m/%d/%Y')::DATE END AS onset FROM case_daily) GROUP BY ALL
), doses AS (
    SELECT municipality_code, date,
        sum(n_cases) FILTER (WHERE scope = 'all' AND dose_vaccine = '1a dose') AS first_all,
        sum(n_cases) FILTER (WHERE scope = 'all' AND dose_vaccine <> '1a dose') AS later_all,
        sum(n_cases) FILTER (WHERE scope = 'maternal' AND dose_vaccine = '1a dose') AS first_group,
        sum(n_cases) FILTER (WHERE scope = 'maternal' AND dose_vaccine <> '1a dose') AS later_group
    FROM (SELECT *, CASE WHEN regexp_full_match(vaccine_application_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(vaccine_application_date, '%m/%d/%Y')::DATE END AS date FROM dose_daily) GROUP BY ALL
), panel AS (
    SELECT d.municipality_code, d.date, coalesce(c.deaths, 0)::BIGINT AS deaths,
        coalesce(s.first_all, 0)::BIGINT AS first_all, coalesce(s.later_all, 0)::BIGINT AS later_all,
        coalesce(s.first_group, 0)::BIGINT AS first_group, coalesce(s.later_group, 0)::BIGINT AS later_group
    FROM days d LEFT JOIN deaths c USING (municipality_code, date) LEFT JOIN doses s USING (municipality_code, date)
), win AS (
    SELECT municipality_code, date, (date - DATE '2021-04-27' + 1)::INTEGER AS t, deaths, first_all, later_all, first_group, later_group
    FROM panel WHERE date BETWEEN DATE '2021-04-27' AND DATE '2022-01-01'
)
SELECT * FROM win
