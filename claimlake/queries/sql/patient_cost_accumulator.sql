SELECT patient_id, claims_start_date, count(*) AS claim_count, sum(total_patient_cost) AS day_cost,
       sum(day_cost) OVER (PARTITION BY patient_id, year(claims_start_date) ORDER BY claims_start_date)
           AS year_to_date_cost
FROM fact GROUP BY 1, 2
