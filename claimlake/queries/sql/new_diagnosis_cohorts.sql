WITH onsets AS (
    SELECT patient_id, diagnosis_code, min(claims_start_date) AS index_date
    FROM (SELECT patient_id, claims_start_date, unnest([*COLUMNS('^icd9_dgns_cd_')]) AS diagnosis_code
          FROM identified_claims)
    WHERE diagnosis_code IS NOT NULL GROUP BY ALL HAVING year(index_date) = 2009),
eligible AS (
    SELECT patient_id, count(*) FILTER (year > 2008 AND covered_months = 12) = 2 AS fully_followed FROM member_years
    GROUP BY patient_id HAVING bool_or(year = 2008 AND covered_months = 12) AND bool_or(year = 2009))
SELECT patient_id, diagnosis_code, index_date,
       round(coalesce(sum(payment_amt) FILTER (index_date - claims_start_date BETWEEN 1 AND 365), 0), 2)
           AS payment_before,
       round(coalesce(sum(payment_amt) FILTER (claims_start_date - index_date BETWEEN 0 AND 364), 0), 2)
           AS payment_after,
       fully_followed
FROM onsets JOIN eligible USING (patient_id) LEFT JOIN fact USING (patient_id) GROUP BY ALL
