-- Typed published outcome rows, repeated lines once.
SELECT municipality_code, onset, sem_pri, n_cases, n_icu, n_icu_na, n_deaths, n_deaths_na, porc_uti, porc_deaths
FROM (SELECT DISTINCT ON (municipality_code, dt_sint) *, CASE WHEN regexp_full_match(dt_sint, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(dt_sint, '%m/%d/%Y')::DATE END AS onset FROM case_daily)
