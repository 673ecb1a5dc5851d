-- Confirmed cases (latest version) with onset in 2020, or in 2021 up to week 43.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC, extract_year DESC) AS rn
        FROM case_notes
    ) WHERE rn = 1
), parsed AS (
    SELECT *, try_strptime(regexp_extract(onset_text, '^(\d{1,2}/\d{1,2}/\d{4})', 1), '%d/%m/%Y')::DATE AS onset
    FROM latest
)
SELECT case_id, onset, epi_week FROM parsed
WHERE final_class = 5 AND (year(onset) = 2020 OR (year(onset) = 2021 AND epi_week <= 43))
