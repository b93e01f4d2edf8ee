SELECT medical_claim_pk, patient_id, claim_category, claims_start_date, death_date,
       claims_start_date - death_date AS days_after_death, payment_amt
FROM fact JOIN beneficiaries USING (patient_id) WHERE claims_start_date > death_date
