SELECT state_code,
       row_number() OVER (PARTITION BY state_code ORDER BY round(sum(payment_amt), 2) DESC, primary_diagnosis_code)
           AS spend_rank,
       primary_diagnosis_code, count(*) AS claim_count, sum(payment_amt) AS total_payment
FROM fact WHERE primary_diagnosis_code IS NOT NULL
GROUP BY state_code, primary_diagnosis_code QUALIFY spend_rank <= 5
