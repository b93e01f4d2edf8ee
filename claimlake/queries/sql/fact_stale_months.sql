SELECT date_trunc('month', claims_start_date)::DATE AS claim_month,
       count(*) FILTER (snapshot_batch IS DISTINCT FROM 'B') AS stored_rows, count(*) AS current_rows,
       coalesce(sum(payment_amt) FILTER (snapshot_batch = 'B'), 0) AS payment_change,
       stored_rows <> current_rows AS stale
FROM fact_with_batch GROUP BY claim_month
