-- Doses recorded within 1 and 7 days, per state and day.
WITH d AS (SELECT state, applied_on, (recorded_at::DATE - applied_on) AS lag FROM (SELECT d.*, k.dose_class FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dose_id) AS rn FROM dose_records) WHERE rn = 1) d JOIN dose_dictionary k ON d.dose_label = k.dose_label) WHERE applied_on IS NOT NULL)
SELECT state, applied_on, count(*)::BIGINT AS n_doses, count(*) FILTER (WHERE lag <= 1)::BIGINT AS within_1,
    count(*) FILTER (WHERE lag <= 7)::BIGINT AS within_7,
    (count(*) - count(*) FILTER (WHERE lag <= 7)) / count(*) AS late_share
FROM d GROUP BY ALL
