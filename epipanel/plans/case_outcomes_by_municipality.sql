-- Daily maternal outcomes by municipality and onset.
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
, counts AS (
    SELECT municipality_code, onset,
    count(*)::BIGINT AS n_cases,
    count(*) FILTER (WHERE icu = 1)::BIGINT AS n_icu,
    count(*) FILTER (WHERE icu = 9 OR icu IS NULL)::BIGINT AS n_icu_na,
    count(*) FILTER (WHERE outcome IN (2, 3))::BIGINT AS n_deaths,
    count(*) FILTER (WHERE outcome = 9 OR outcome IS NULL)::BIGINT AS n_deaths_na
    FROM cohort WHERE onset IS NOT NULL
    GROUP BY ALL
)
SELECT municipality_code, onset, n_cases, n_icu, n_icu_na, n_deaths, n_deaths_na,
    CASE WHEN n_cases - n_icu_na <> 0 THEN 100 * n_icu / (n_cases - n_icu_na) END AS porc_uti,
    CASE WHEN n_cases - n_deaths_na <> 0 THEN 100 * n_deaths / (n_cases - n_deaths_na) END AS porc_deaths
FROM counts
