SELECT patient_id, provider_npi, procedure_code, claims_start_date, count(*) AS claim_count,
       min(claim_id) AS first_claim_id, list_sum(list(amount ORDER BY claim_id)[2:]) AS excess_payment
FROM (
    SELECT patient_id, provider_npi, procedure_code, claims_start_date, claim_id, max(payment_amt) AS amount
    FROM service_lines GROUP BY ALL)
WHERE provider_npi IS NOT NULL AND procedure_code IS NOT NULL AND claims_start_date IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
