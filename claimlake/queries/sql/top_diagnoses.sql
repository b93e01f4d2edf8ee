SELECT row_number() OVER (
           ORDER BY round(avg(payment_amt), 6) DESC, primary_diagnosis_code, primary_diagnosis_description NULLS LAST
       ) AS cost_rank,
       primary_diagnosis_code, primary_diagnosis_description, count(*) AS claim_count, avg(payment_amt) AS avg_payment
FROM fact WHERE primary_diagnosis_code IS NOT NULL
GROUP BY primary_diagnosis_code, primary_diagnosis_description QUALIFY cost_rank <= 20
