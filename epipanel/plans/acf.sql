-- Autocorrelation of each model series at lags 1..50 with one mean and one denominator.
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
), logged AS (
    SELECT municipality_code, date, ln(deaths + 1) AS deaths, ln(first_all + 1) AS first_all, ln(later_all + 1) AS later_all,
        ln(first_group + 1) AS first_group, ln(later_group + 1) AS later_group FROM win
), st AS (
    SELECT municipality_code, date,
        deaths - lag(deaths, 1) OVER w AS deaths,
        (first_all - lag(first_all, 1) OVER w) - (lag(first_all, 7) OVER w - lag(first_all, 8) OVER w) AS first_all,
        (later_all - lag(later_all, 1) OVER w) - (lag(later_all, 7) OVER w - lag(later_all, 8) OVER w) AS later_all,
        (first_group - lag(first_group, 1) OVER w) - (lag(first_group, 7) OVER w - lag(first_group, 8) OVER w) AS first_group,
        (later_group - lag(later_group, 1) OVER w) - (lag(later_group, 7) OVER w - lag(later_group, 8) OVER w) AS later_group
    FROM logged WINDOW w AS (PARTITION BY municipality_code ORDER BY date)
), model AS (SELECT * FROM st WHERE date >= DATE '2021-05-05')
, long AS (
    SELECT municipality_code, variable, row_number() OVER (PARTITION BY municipality_code, variable ORDER BY date) AS t, value
    FROM (UNPIVOT model ON deaths, first_all, later_all, first_group, later_group INTO NAME variable VALUE value)
), centred AS (
    SELECT municipality_code, variable, t, value - avg(value) OVER (PARTITION BY municipality_code, variable) AS c,
        count(*) OVER (PARTITION BY municipality_code, variable) AS n
    FROM long
), lags AS (SELECT unnest(range(1, 51)) AS lag),
den AS (SELECT municipality_code, variable, sum(c * c) AS ss, any_value(n) AS n FROM centred GROUP BY ALL),
num AS (
    SELECT a.municipality_code, a.variable, l.lag, sum(a.c * b.c) AS s
    FROM centred a JOIN lags l ON true JOIN centred b
      ON a.municipality_code = b.municipality_code AND a.variable = b.variable AND b.t = a.t - l.lag
    GROUP BY ALL
)
SELECT num.municipality_code, num.variable, num.lag::INTEGER AS lag, CASE WHEN ss = 0 THEN NULL ELSE s / ss END AS acf,
    1.959964 / sqrt(n) AS band
FROM num JOIN den USING (municipality_code, variable)
WHERE num.lag <= n - 1
