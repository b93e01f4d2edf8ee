SELECT patient_age_at_claim, round(total_patient_cost, 2) AS total_patient_cost, count(*) AS claim_count
FROM fact WHERE patient_age_at_claim IS NOT NULL GROUP BY 1, 2
