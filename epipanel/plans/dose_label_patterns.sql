-- Labels classified by the first matching text rule.
WITH labels AS (SELECT dose_label, count(*)::BIGINT AS n_doses FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dose_id) AS rn FROM dose_records) WHERE rn = 1) GROUP BY ALL)
SELECT dose_label,
    CASE WHEN contains(dose_label, '1ª Dose') THEN '1a dose'
         WHEN contains(dose_label, '2ª') THEN '2a dose'
         WHEN contains(dose_label, 'nica') THEN 'dose unica'
         WHEN contains(dose_label, 'DoseÂ') THEN 'dose unica'
         WHEN contains(dose_label, 'Adicional') THEN 'dose adicional'
         WHEN dose_label = 'Dose' THEN 'dose unica'
         WHEN contains(dose_label, '3ª') THEN 'dose adicional'
         WHEN contains(dose_label, 'Reforço') THEN 'dose adicional' END AS pattern_class,
    n_doses
FROM labels
