SELECT *, md5(provider_npi::VARCHAR) AS provider_key,
       1 / count(*) OVER (PARTITION BY medical_claim_pk) AS allocation_weight
FROM (
    SELECT DISTINCT
        md5(claim_id || '-' || claim_category || '-' || coalesce(segment, '_dbt_utils_surrogate_key_null_'))
            AS medical_claim_pk,
        unnest(['attending', 'operating', 'performing']) AS provider_role,
        unnest([attending_physician_npi, operating_physician_npi, provider_physician_npi]) AS provider_npi
    FROM claims WHERE year(claims_start_date) BETWEEN 2008 AND 2010)
WHERE provider_npi IS NOT NULL
