SELECT date_actual, year(date_actual) AS year, quarter(date_actual) AS quarter, month(date_actual) AS month,
       monthname(date_actual) AS month_name, dayofweek(date_actual) + 1 AS day_of_week, day_type,
       count(claim_id) AS claim_count, coalesce(sum(payment_amt), 0) AS total_payment,
       coalesce(sum(total_patient_cost), 0) AS total_patient_cost
FROM calendar LEFT JOIN fact ON claims_start_date = date_actual GROUP BY date_actual, day_type
