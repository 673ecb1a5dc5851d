-- Published daily outcome counts that differ from those rebuilt from case records.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC, extract_year DESC) AS rn
        FROM case_notes
    ) WHERE rn = 1
), parsed AS (
    SELECT *,
        try_strptime(regexp_extract(onset_text, '^(\d{1,2}/\d{1,2}/\d{4})', 1), '%d/%m/%Y')::DATE AS onset,
        try_strptime(regexp_extract(birth_text, '^(\d{1,2}/\d{1,2}/\d{4})', 1), '%d/%m/%Y')::DATE AS birth
    FROM latest
), derived AS (
    SELECT *,
        coalesce(year(age(onset::TIMESTAMP, birth::TIMESTAMP))::INTEGER, reported_age) AS age,
        CASE WHEN gestation = 1 THEN '1tri' WHEN gestation = 2 THEN '2tri' WHEN gestation = 3 THEN '3tri'
             WHEN gestation = 4 THEN 'IG_ig' WHEN gestation IN (5, 9) AND postpartum = 1 THEN 'puerp' END AS status
    FROM parsed
), cohort AS (
SELECT case_id, onset, age, status, state, municipality_code, epi_week, outcome, icu
FROM derived
WHERE final_class = 5 AND sex = 'F' AND status IS NOT NULL AND age BETWEEN 10 AND 55
)
, rebuilt AS (
    SELECT municipality_code, onset, count(*) AS n_cases, count(*) FILTER (WHERE icu = 1) AS n_icu,
        count(*) FILTER (WHERE icu = 9 OR icu IS NULL) AS n_icu_na, count(*) FILTER (WHERE outcome IN (2, 3)) AS n_deaths,
        count(*) FILTER (WHERE outcome = 9 OR outcome IS NULL) AS n_deaths_na
    FROM cohort WHERE onset BETWEEN DATE '2021-01-03' AND DATE '2022-01-01'
      AND municipality_code IN (SELECT municipality_code FROM case_daily)
    GROUP BY ALL
), published AS (
    SELECT municipality_code, onset, sum(n_cases) AS n_cases, sum(n_icu) AS n_icu, sum(n_icu_na) AS n_icu_na,
        sum(n_deaths) AS n_deaths, sum(n_deaths_na) AS n_deaths_na
    FROM (SELECT DISTINCT ON (municipality_code, dt_sint) *, CASE WHEN regexp_full_match(dt_sint, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(dt_sint, '%m/%d/%Y')::DATE END AS onset FROM case_daily) WHERE onset BETWEEN DATE '2021-01-03' AND DATE '2022-01-01' GROUP BY ALL
), pl AS (UNPIVOT published ON n_cases, n_icu, n_icu_na, n_deaths, n_deaths_na INTO NAME measure VALUE v),
rl AS (UNPIVOT rebuilt ON n_cases, n_icu, n_icu_na, n_deaths, n_deaths_na INTO NAME measure VALUE v)
SELECT coalesce(pl.municipality_code, rl.municipality_code) AS municipality_code, coalesce(pl.onset, rl.onset) AS onset,
    coalesce(pl.measure, rl.measure) AS measure, coalesce(pl.v, 0)::BIGINT AS published, coalesce(rl.v, 0)::BIGINT AS rebuilt
FROM pl FULL JOIN rl ON pl.municipality_code = rl.municipality_code AND pl.onset = rl.onset AND pl.measure = rl.measure
WHERE coalesce(pl.v, 0) <> coalesce(rl.v, 0)
