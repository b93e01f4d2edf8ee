WITH coarse AS (
    SELECT sha256('extract-1:' || patient_id) AS patient_token, year(claims_start_date) AS claim_year,
           CASE WHEN patient_age_at_claim >= 0 THEN least(patient_age_at_claim // 10 * 10, 90) END AS age_band,
           gender, state_code, claim_category, primary_diagnosis_code, payment_amt, total_patient_cost
    FROM fact),
pooled AS (
    SELECT * REPLACE (if(count(DISTINCT patient_token) OVER peers < 11, '*', state_code) AS state_code) FROM coarse
    WINDOW peers AS (PARTITION BY claim_year, age_band, gender, state_code))
SELECT * FROM pooled
QUALIFY count(DISTINCT patient_token) OVER (PARTITION BY claim_year, age_band, gender, state_code) >= 11
