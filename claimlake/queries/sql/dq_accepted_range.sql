SELECT medical_claim_pk, patient_id, claim_id, claim_category, claims_start_date, payment_amt
FROM fact WHERE payment_amt < -10000
