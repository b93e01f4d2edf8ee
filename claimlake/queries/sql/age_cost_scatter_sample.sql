WITH points AS (
    SELECT DISTINCT medical_claim_pk, claim_category, (floor(patient_age_at_claim / 5) * 5)::BIGINT AS age_band,
           patient_age_at_claim, round(total_patient_cost, 2) AS total_patient_cost
    FROM fact WHERE patient_age_at_claim IS NOT NULL)
SELECT *, greatest(count(*) OVER (PARTITION BY claim_category, age_band) / 200, 1) AS sample_weight
FROM points
QUALIFY row_number() OVER (
    PARTITION BY claim_category, age_band ORDER BY medical_claim_pk, patient_age_at_claim, total_patient_cost
) <= 200
