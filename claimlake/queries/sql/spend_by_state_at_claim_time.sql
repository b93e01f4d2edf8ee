SELECT s.state_code AS state_at_claim, year(claims_start_date) AS claim_year, count(*) AS claim_count,
       sum(payment_amt) AS total_payment,
       sum(if(f.state_code IS DISTINCT FROM s.state_code, payment_amt, 0)) AS moved_payment
FROM fact f ASOF LEFT JOIN yearly_snapshots s ON f.patient_id = s.patient_id AND year(claims_start_date) >= s.year
GROUP BY 1, 2
