SELECT * FROM (VALUES
    ('stg_beneficiary_2008', 'silver', 'view', (SELECT count(*) FROM snapshots WHERE snapshot_year = '2008')),
    ('stg_beneficiary_2009', 'silver', 'view', (SELECT count(*) FROM snapshots WHERE snapshot_year = '2009')),
    ('stg_beneficiary_2010', 'silver', 'view', (SELECT count(*) FROM snapshots WHERE snapshot_year = '2010')),
    ('stg_beneficiaries', 'silver', 'view', (SELECT count(*) FROM beneficiaries)),
    ('stg_carrier_2008_2010_a', 'silver', 'view', (SELECT count(*) FROM carrier WHERE snapshot_batch = 'A')),
    ('stg_carrier_2008_2010_b', 'silver', 'view', (SELECT count(*) FROM carrier WHERE snapshot_batch = 'B')),
    ('stg_carrier', 'silver', 'view', (SELECT count(*) FROM carrier)),
    ('stg_inpatient', 'silver', 'view', (SELECT count(*) FROM inpatient)),
    ('dim_date', 'gold', 'table', (SELECT count(*) FROM calendar)),
    ('dim_providers', 'gold', 'table', (SELECT count(DISTINCT npi) FROM roles)),
    ('fct_medical_claims', 'gold', 'table', (SELECT count(*) FROM fact))
) AS models(model_name, layer, "materialized", row_count)
