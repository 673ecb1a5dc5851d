-- Dose ids held by more than one row.
SELECT dose_id, count(*)::BIGINT AS n_rows FROM dose_records GROUP BY dose_id HAVING count(*) > 1
