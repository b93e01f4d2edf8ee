SELECT date_trunc('month', claims_start_date)::DATE AS claim_month, state_code, count(*) AS claim_count,
       sum(payment_amt) AS total_payment, sum(total_patient_cost) AS total_patient_cost
FROM fact GROUP BY 1, 2
