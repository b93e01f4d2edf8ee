SELECT lookup_name, key_value, count(*) AS claim_count, sum(payment_amt) AS total_payment
FROM (
    SELECT 'patient' AS lookup_name, patient_id AS key_value, payment_amt
    FROM fact ANTI JOIN beneficiaries USING (patient_id)
    UNION ALL SELECT 'diagnosis', primary_diagnosis_code, payment_amt
    FROM fact ANTI JOIN icd9_codes ON icd9_code = primary_diagnosis_code
    UNION ALL SELECT 'date', claims_start_date::VARCHAR, payment_amt
    FROM fact ANTI JOIN calendar ON date_actual = claims_start_date)
WHERE key_value IS NOT NULL GROUP BY ALL
