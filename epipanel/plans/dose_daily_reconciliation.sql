-- Published daily dose counts that differ from those rebuilt from the register.
WITH doses AS (
    SELECT d.*, k.dose_class FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dose_id) AS rn FROM dose_records) WHERE rn = 1) d
    JOIN dose_dictionary k ON d.dose_label = k.dose_label
    WHERE d.applied_on BETWEEN DATE '2021-01-03' AND DATE '2022-01-01'
      AND d.municipality_code IN (SELECT municipality_code FROM dose_daily)
), rebuilt AS (
    SELECT municipality_code, applied_on AS date, 'all' AS scope, dose_class, count(*) AS n FROM doses GROUP BY ALL
    UNION ALL
    SELECT municipality_code, applied_on, 'maternal', dose_class, count(*) FROM doses
    WHERE group_code IN ('1801', '1801.0', '1901', '1901.0') GROUP BY ALL
), published AS (
    SELECT municipality_code, date, scope, dose_vaccine AS dose_class, sum(n_cases) AS n
    FROM (SELECT *, CASE WHEN regexp_full_match(vaccine_application_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(vaccine_application_date, '%m/%d/%Y')::DATE END AS date FROM dose_daily) WHERE date BETWEEN DATE '2021-01-03' AND DATE '2022-01-01' GROUP BY ALL
)
SELECT coalesce(p.municipality_code, r.municipality_code) AS municipality_code, coalesce(p.date, r.date) AS date,
    coalesce(p.scope, r.scope) AS scope, coalesce(p.dose_class, r.dose_class) AS dose_class,
    coalesce(p.n, 0)::BIGINT AS published, coalesce(r.n, 0)::BIGINT AS rebuilt
FROM published p FULL JOIN rebuilt r
  ON p.municipality_code = r.municipality_code AND p.date = r.date AND p.scope = r.scope AND p.dose_class = r.dose_class
WHERE coalesce(p.n, 0) <> coalesce(r.n, 0)
