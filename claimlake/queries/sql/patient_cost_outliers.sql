WITH costs AS (
    SELECT medical_claim_pk, patient_id, claim_category, (floor(patient_age_at_claim / 5) * 5)::BIGINT AS age_band,
           round(total_patient_cost, 2) AS total_patient_cost
    FROM fact WHERE patient_age_at_claim IS NOT NULL
), limits AS (
    SELECT claim_category, age_band, list_sort(list(total_patient_cost))[(count(*) * 99 + 99) // 100] AS p99_cost
    FROM costs GROUP BY 1, 2)
SELECT * FROM costs JOIN limits USING (claim_category, age_band) WHERE total_patient_cost > p99_cost
