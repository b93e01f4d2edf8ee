WITH gaps AS (
    SELECT *, claims_start_date - lag(claims_start_date) OVER (
        PARTITION BY patient_id ORDER BY claims_start_date) AS gap
    FROM carrier WHERE year(claims_start_date) BETWEEN 2008 AND 2010
), numbered AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY patient_id ORDER BY claims_start_date) AS spell
    FROM gaps)
SELECT patient_id, min(claims_start_date) AS spell_start, max(claims_start_date) AS spell_end,
       count(*) AS claim_count, sum(payment_amt) AS total_payment
FROM numbered GROUP BY patient_id, spell
