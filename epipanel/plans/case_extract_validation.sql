-- Problems found in case extract rows, one row per distinct (version, problem).
WITH parsed AS (
    SELECT c.*, r.state AS known_state,
        try_strptime(regexp_extract(onset_text, '^(\d{1,2}/\d{1,2}/\d{4})', 1), '%d/%m/%Y')::DATE AS onset,
        try_strptime(regexp_extract(birth_text, '^(\d{1,2}/\d{1,2}/\d{4})', 1), '%d/%m/%Y')::DATE AS birth
    FROM case_notes c LEFT JOIN state_regions r ON c.state = r.state
), problems AS (
    SELECT case_id, extract_year, updated_at, 'onset_missing' AS problem FROM parsed WHERE onset_text IS NULL OR onset_text = ''
    UNION ALL
    SELECT case_id, extract_year, updated_at, 'onset_invalid' FROM parsed WHERE onset_text <> '' AND onset IS NULL
    UNION ALL
    SELECT case_id, extract_year, updated_at, 'birth_invalid' FROM parsed WHERE birth_text <> '' AND birth IS NULL
    UNION ALL
    SELECT case_id, extract_year, updated_at, 'week_mismatch' FROM parsed
    WHERE onset IS NOT NULL AND epi_week IS NOT NULL
      AND epi_week <> (dayofyear(onset - dayofweek(onset)::INTEGER + 3) - 1) // 7 + 1
    UNION ALL
    SELECT case_id, extract_year, updated_at, 'state_unknown' FROM parsed WHERE known_state IS NULL
)
SELECT DISTINCT case_id, extract_year, updated_at, problem FROM problems
