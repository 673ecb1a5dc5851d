-- Doses by state, day and label as typed.
SELECT state, applied_on, dose_label, count(*)::BIGINT AS n FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dose_id) AS rn FROM dose_records) WHERE rn = 1) GROUP BY ALL
