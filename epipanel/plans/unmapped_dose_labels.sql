-- Labels without a dictionary class, with doses and share of all doses.
WITH labels AS (SELECT dose_label, count(*)::BIGINT AS n_doses FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dose_id) AS rn FROM dose_records) WHERE rn = 1) GROUP BY ALL)
SELECT dose_label, n_doses, n_doses / (SELECT count(DISTINCT dose_id) FROM dose_records) AS share
FROM labels WHERE dose_label IS NULL OR dose_label NOT IN (SELECT dose_label FROM dose_dictionary)
