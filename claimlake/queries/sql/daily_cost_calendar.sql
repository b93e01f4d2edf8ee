WITH state_days AS (
    SELECT state_code, unnest((SELECT list(date_actual) FROM calendar)) AS date_actual
    FROM (SELECT DISTINCT state_code FROM fact)
), daily AS (
    SELECT d.state_code, d.date_actual, day_type, count(claim_id) AS claim_count,
           coalesce(sum(total_patient_cost), 0) AS patient_cost
    FROM state_days d JOIN calendar USING (date_actual)
    LEFT JOIN fact f ON f.state_code IS NOT DISTINCT FROM d.state_code AND claims_start_date = d.date_actual
    GROUP BY ALL)
SELECT *, avg(patient_cost) OVER (PARTITION BY state_code ORDER BY date_actual ROWS 27 PRECEDING) AS avg_28_days,
       sum(patient_cost) OVER (PARTITION BY state_code, year(date_actual) ORDER BY date_actual) AS year_to_date
FROM daily
