SELECT grouping(state_code, claim_year, claim_category) AS rollup_level, state_code, claim_year, claim_category,
       count(*) AS claim_count, count(DISTINCT patient_id) AS patient_count, sum(payment_amt) AS total_payment,
       sum(total_patient_cost) AS total_patient_cost, sum(total_gross_claim_amt) AS total_gross
FROM (SELECT *, year(claims_start_date) AS claim_year FROM fact)
GROUP BY CUBE (state_code, claim_year, claim_category) HAVING count(*) > 0
