SELECT claim_category, date_trunc('quarter', claims_start_date)::DATE AS quarter_start,
       sum(payment_amt) AS insurer_paid, sum(primary_payer_paid_amt) AS other_payer_paid,
       sum(coalesce(patient_deductible_amt, inpatient_deductible_amt + blood_deductible_amt)) AS deductibles,
       sum(patient_coinsurance_amt) AS coinsurance,
       (deductibles + coinsurance)
           / nullif(round(insurer_paid + other_payer_paid + deductibles + coinsurance, 2), 0) AS patient_share
FROM claims WHERE year(claims_start_date) BETWEEN 2008 AND 2010 GROUP BY 1, 2
