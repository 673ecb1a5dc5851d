-- Running total of daily doses per state and class.
WITH daily AS (SELECT state, dose_class, applied_on, count(*)::BIGINT AS n_doses FROM (SELECT d.*, k.dose_class FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dose_id) AS rn FROM dose_records) WHERE rn = 1) d JOIN dose_dictionary k ON d.dose_label = k.dose_label) WHERE applied_on IS NOT NULL GROUP BY ALL)
SELECT state, dose_class, applied_on, n_doses,
    (sum(n_doses) OVER (PARTITION BY state, dose_class ORDER BY applied_on ROWS UNBOUNDED PRECEDING))::BIGINT AS cum_doses
FROM daily
