-- Days from onset to first notification, counted over cases.
WITH first AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY updated_at, extract_year) AS rn
        FROM case_notes
    ) WHERE rn = 1
), delays AS (
    SELECT (updated_at::DATE - try_strptime(regexp_extract(onset_text, '^(\d{1,2}/\d{1,2}/\d{4})', 1), '%d/%m/%Y')::DATE)::INTEGER AS delay_days
    FROM first
)
SELECT delay_days, count(*)::BIGINT AS n_cases FROM delays WHERE delay_days IS NOT NULL GROUP BY delay_days
