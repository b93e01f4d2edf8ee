SELECT primary_diagnosis_code, claim_year,
       count(*) FILTER (year(claims_start_date) = claim_year) AS claim_count, count(*) - claim_count AS prior_count,
       sum(if(year(claims_start_date) = claim_year, payment_amt, 0)) AS total_payment,
       sum(if(year(claims_start_date) < claim_year, payment_amt, 0)) AS prior_payment,
       round(total_payment - prior_payment, 2) AS payment_change,
       if(prior_payment > 0.005, payment_change / prior_payment, NULL) AS growth_rate
FROM (SELECT *, unnest([2009, 2010])::BIGINT AS claim_year FROM fact)
WHERE claim_year - year(claims_start_date) IN (0, 1) GROUP BY 1, 2
