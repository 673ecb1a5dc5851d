-- Doses per state and recording delay in days.
SELECT state, (recorded_at::DATE - applied_on)::INTEGER AS delay_days, count(*)::BIGINT AS n_doses
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dose_id) AS rn FROM dose_records) WHERE rn = 1) WHERE applied_on IS NOT NULL GROUP BY ALL
