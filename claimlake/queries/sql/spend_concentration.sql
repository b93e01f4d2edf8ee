WITH patients AS (
    SELECT year(claims_start_date) AS claim_year, patient_id, sum(payment_amt) AS paid FROM fact GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY claim_year ORDER BY paid DESC) AS place,
           count(*) OVER (PARTITION BY claim_year) AS n, sum(paid) OVER (PARTITION BY claim_year) AS year_total
    FROM patients)
SELECT claim_year, top_percent, count(*) AS patient_count, sum(paid) AS total_payment, min(paid) AS cutoff_payment,
       sum(paid) / nullif(round(min(year_total), 2), 0) AS payment_share
FROM (SELECT *, unnest([1, 5, 10, 20, 50, 100])::BIGINT AS top_percent FROM ranked)
WHERE (place - 1) * 100 < n * top_percent GROUP BY 1, 2
