SELECT claims_start_date, claim_category, count(*) AS claim_count, sum(payment_amt) AS total_payment,
       sum(total_patient_cost) AS total_patient_cost
FROM fact WHERE claims_start_date BETWEEN DATE '2009-03-15' AND DATE '2009-08-14' GROUP BY ALL
