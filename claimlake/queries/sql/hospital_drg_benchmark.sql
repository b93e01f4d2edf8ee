SELECT provider_institution_id, count(*) AS claim_count, sum(payment_amt) AS observed_payment,
       sum(usual_payment) AS expected_payment,
       if(expected_payment > 0.005, observed_payment / expected_payment, NULL) AS payment_ratio,
       coalesce(sum(length_of_stay_days), 0)::BIGINT AS observed_days,
       sum(if(length_of_stay_days IS NULL, 0, usual_days)) AS expected_days
FROM (
    SELECT *, avg(payment_amt) OVER (PARTITION BY drg_code) AS usual_payment,
           avg(length_of_stay_days) OVER (PARTITION BY drg_code) AS usual_days
    FROM inpatient WHERE provider_institution_id IS NOT NULL AND drg_code IS NOT NULL)
GROUP BY 1
