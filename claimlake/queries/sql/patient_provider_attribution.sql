SELECT patient_id, claim_year, provider_npi, visit_count, (sum(visit_count) OVER seen)::BIGINT AS total_visits,
       count(*) OVER seen AS provider_count, visit_count / total_visits AS visit_share
FROM (
    SELECT patient_id, year(claims_start_date) AS claim_year, provider_physician_npi AS provider_npi,
           count(DISTINCT claims_start_date) AS visit_count, max(claims_start_date) AS last_visit
    FROM carrier WHERE provider_npi IS NOT NULL AND claim_year BETWEEN 2008 AND 2010 GROUP BY ALL)
WINDOW seen AS (PARTITION BY patient_id, claim_year)
QUALIFY row_number() OVER (seen ORDER BY visit_count DESC, last_visit DESC, provider_npi) = 1
