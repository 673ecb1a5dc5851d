-- Daily doses by class, per state and nationally, each dose once.
WITH doses AS (SELECT d.*, k.dose_class FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dose_id) AS rn FROM dose_records) WHERE rn = 1) d JOIN dose_dictionary k ON d.dose_label = k.dose_label)
SELECT 'state' AS level, state, applied_on, dose_class, count(*)::BIGINT AS n_doses FROM doses GROUP BY state, applied_on, dose_class
UNION ALL
SELECT 'national', NULL, applied_on, dose_class, count(*)::BIGINT FROM doses GROUP BY applied_on, dose_class
