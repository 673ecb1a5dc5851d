-- Doses without a day or dated before the campaign start.
SELECT dose_id, applied_on, recorded_at, CASE WHEN applied_on IS NULL THEN 'missing' ELSE 'before_start' END AS reason
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dose_id) AS rn FROM dose_records) WHERE rn = 1) WHERE applied_on IS NULL OR applied_on < DATE '2021-01-17'
