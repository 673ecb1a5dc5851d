-- Distinct people with a dose of each class, per state.
SELECT d.state, k.dose_class, count(DISTINCT d.patient_ref)::BIGINT AS people
FROM dose_records d JOIN dose_dictionary k ON d.dose_label = k.dose_label
WHERE d.patient_ref IS NOT NULL GROUP BY ALL
