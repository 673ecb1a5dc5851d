-- Daily doses by class per region, with the maternal share.
WITH d AS (SELECT c.*, r.region FROM (SELECT d.*, k.dose_class FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dose_id) AS rn FROM dose_records) WHERE rn = 1) d JOIN dose_dictionary k ON d.dose_label = k.dose_label) c LEFT JOIN state_regions r ON c.state = r.state WHERE c.applied_on IS NOT NULL)
SELECT region, applied_on, dose_class, count(*)::BIGINT AS n_doses,
    count(*) FILTER (WHERE group_code IN ('1801', '1801.0', '1901', '1901.0'))::BIGINT AS n_maternal,
    count(*) FILTER (WHERE group_code IN ('1801', '1801.0', '1901', '1901.0')) / count(*) AS maternal_share
FROM d GROUP BY ALL
