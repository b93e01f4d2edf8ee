SELECT md5(npi::VARCHAR) AS provider_key, npi AS provider_npi,
       count(*) FILTER (role = 'attending') AS attending_claims,
       count(*) FILTER (role = 'operating') AS operating_claims,
       count(*) FILTER (role = 'carrier') AS carrier_claims, count(DISTINCT patient_id) AS patient_count,
       sum(if(role = 'attending', payment_amt, 0)) AS attending_payment,
       sum(if(role = 'carrier', payment_amt, 0)) AS carrier_payment,
       min(claims_start_date) AS first_claim_date, max(claims_start_date) AS last_claim_date
FROM roles GROUP BY npi
