SELECT date_trunc('month', claims_start_date)::DATE AS claim_month, count(*) AS claim_count,
       sum(total_patient_cost) AS total_patient_cost
FROM fact GROUP BY 1
