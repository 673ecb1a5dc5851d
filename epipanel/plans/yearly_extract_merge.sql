-- Yearly extracts merged: risk flag recoded, each distinct record once.
SELECT DISTINCT case_id, onset_text, birth_text, epi_week, state, municipality_code, final_class, sex,
    gestation, postpartum, reported_age, outcome, icu,
    CASE WHEN risk_flag = 1 THEN 'S' WHEN risk_flag = 2 THEN 'N' END AS risk_flag, updated_at
FROM case_notes
