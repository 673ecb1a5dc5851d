-- Published percentages that disagree with their own counts.
WITH r AS (
    SELECT municipality_code, onset, porc_uti, porc_deaths,
        CASE WHEN n_cases - n_icu_na <> 0 THEN 100 * n_icu / (n_cases - n_icu_na) END AS re_uti,
        CASE WHEN n_cases - n_deaths_na <> 0 THEN 100 * n_deaths / (n_cases - n_deaths_na) END AS re_deaths
    FROM (SELECT DISTINCT ON (municipality_code, dt_sint) *, CASE WHEN regexp_full_match(dt_sint, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(dt_sint, '%m/%d/%Y')::DATE END AS onset FROM case_daily)
), pairs AS (
    SELECT municipality_code, onset, 'porc_uti' AS measure, porc_uti AS published, re_uti AS recomputed FROM r
    UNION ALL
    SELECT municipality_code, onset, 'porc_deaths', porc_deaths, re_deaths FROM r
)
SELECT * FROM pairs
WHERE (published IS NULL) <> (recomputed IS NULL)
   OR abs(published - recomputed) > 1e-9 * greatest(abs(published), abs(recomputed))
