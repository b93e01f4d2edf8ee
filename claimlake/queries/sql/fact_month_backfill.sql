SELECT date_trunc('month', claims_start_date)::DATE AS claim_month, claim_category, count(*) AS claim_count,
       sum(payment_amt) AS total_payment,
       claims_start_date BETWEEN DATE '2009-01-01' AND DATE '2009-06-30' AS rebuilt
FROM fact_with_batch WHERE rebuilt OR snapshot_batch IS DISTINCT FROM 'B' GROUP BY ALL
