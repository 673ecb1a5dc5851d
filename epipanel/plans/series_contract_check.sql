-- Extent, gaps and unreadable dates of each area's published outcome series.
WITH agg AS (
    SELECT municipality_code, count(DISTINCT onset)::BIGINT AS n_days, min(onset) AS first_day, max(onset) AS last_day,
        count(*) FILTER (WHERE onset IS NULL)::BIGINT AS unparsed
    FROM (SELECT DISTINCT ON (municipality_code, dt_sint) *, CASE WHEN regexp_full_match(dt_sint, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(dt_sint, '%m/%d/%Y')::DATE END AS onset FROM case_daily) GROUP BY municipality_code
)
SELECT municipality_code, n_days, first_day, last_day,
    coalesce((last_day - first_day) + 1 - n_days, 0)::BIGINT AS missing_days, unparsed,
    CASE WHEN unparsed > 0 THEN 'unreadable' WHEN coalesce((last_day - first_day) + 1 - n_days, 0) > 0 THEN 'gapped' ELSE 'ok' END AS status
FROM agg
