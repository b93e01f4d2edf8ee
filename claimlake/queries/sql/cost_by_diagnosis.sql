SELECT primary_diagnosis_code, primary_diagnosis_description, count(*) AS claim_count,
       avg(payment_amt) AS avg_payment
FROM fact GROUP BY ALL
