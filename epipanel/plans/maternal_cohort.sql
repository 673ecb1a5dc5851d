-- Maternal cohort: latest version of each case, confirmed, female, pregnant or
-- postpartum, aged 10 to 55 at onset.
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
)
SELECT case_id, onset, age, status, state, municipality_code, epi_week, outcome, icu
FROM derived
WHERE final_class = 5 AND sex = 'F' AND status IS NOT NULL AND age BETWEEN 10 AND 55
