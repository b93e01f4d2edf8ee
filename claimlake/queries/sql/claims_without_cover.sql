WITH covers AS (
    SELECT desynpuf_id, year, max(bene_hi_cvrage_tot_mons) AS hospital, max(bene_smi_cvrage_tot_mons) AS medical
    FROM raw_beneficiaries GROUP BY ALL)
SELECT patient_id, year(claims_start_date) AS year, claim_category, count(*) AS claim_count,
       sum(payment_amt) AS total_payment,
       if(desynpuf_id IS NULL, 'not_enrolled', if(months IS NULL, 'cover_unknown', 'no_cover')) AS reason
FROM (
    SELECT *, if(claim_category = 'Inpatient', hospital, medical) AS months
    FROM fact LEFT JOIN covers ON desynpuf_id = patient_id AND year = year(claims_start_date))
WHERE coalesce(months, 0) <= 0
GROUP BY ALL
