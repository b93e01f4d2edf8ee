-- The models, as common table expressions that every other file in this folder may use.
raw_beneficiaries AS (
    SELECT *, 2008 AS year FROM beneficiary_2008
    UNION ALL SELECT *, 2009 FROM beneficiary_2009
    UNION ALL SELECT *, 2010 FROM beneficiary_2010
),
raw_carrier AS (
    SELECT *, 'A' AS snapshot_batch FROM carrier_claims_a UNION ALL SELECT *, 'B' FROM carrier_claims_b
),
-- All raw rows, with each column <name>_dt read as a date into <name>_day.
raw_rows AS (
    SELECT *, try_strptime(regexp_extract(COLUMNS('^(.*)_dt$')::VARCHAR, '^\d{8}$'), '%Y%m%d')::DATE AS '\1_day'
    FROM (
        SELECT 'beneficiary_' || year AS source_table, * FROM raw_beneficiaries
        UNION ALL BY NAME SELECT 'inpatient_claims' AS source_table, * FROM inpatient_claims
        UNION ALL BY NAME SELECT 'carrier_claims_' || lower(snapshot_batch) AS source_table, * FROM raw_carrier)
),
snapshots AS (
    SELECT desynpuf_id AS patient_id, bene_birth_day AS birth_date, bene_death_day AS death_date,
           CASE bene_sex_ident_cd WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' ELSE 'Unknown' END AS gender,
           if(bene_death_dt IS NULL, 'Alive', 'Deceased') AS vital_status,
           sp_state_code::VARCHAR AS state_code, year::VARCHAR AS snapshot_year
    FROM raw_rows WHERE source_table LIKE 'beneficiary%' AND desynpuf_id IS NOT NULL
),
yearly_snapshots AS (
    SELECT DISTINCT ON (patient_id, snapshot_year) *, snapshot_year::BIGINT AS year FROM snapshots
    ORDER BY birth_date NULLS LAST, death_date NULLS LAST, gender, vital_status, state_code NULLS LAST
),
beneficiaries AS (
    SELECT * EXCLUDE (year) FROM yearly_snapshots QUALIFY year = max(year) OVER (PARTITION BY patient_id)
),
identified_claims AS (
    SELECT *, desynpuf_id AS patient_id, clm_id::VARCHAR AS claim_id, clm_from_day AS claims_start_date,
           clm_thru_day AS claims_end_date, icd9_dgns_cd_1 AS primary_diagnosis_code
    FROM raw_rows WHERE desynpuf_id IS NOT NULL AND clm_id IS NOT NULL
),
inpatient AS (
    SELECT patient_id, claim_id, prvdr_num AS provider_institution_id, segment::VARCHAR AS segment,
           claims_start_date, claims_end_date, clm_admsn_day AS admission_date, nch_bene_dschrg_day AS discharge_date,
           clm_drg_cd AS drg_code, primary_diagnosis_code, icd9_prcdr_cd_1 AS primary_procedure_code,
           at_physn_npi AS attending_physician_npi, op_physn_npi AS operating_physician_npi,
           coalesce(clm_pmt_amt, 0) AS payment_amt, coalesce(nch_prmry_pyr_clm_pd_amt, 0) AS primary_payer_paid_amt,
           coalesce(nch_bene_ip_ddctbl_amt, 0) AS inpatient_deductible_amt,
           coalesce(nch_bene_pta_coinsrnc_lblty_am, 0) AS patient_coinsurance_amt,
           coalesce(nch_bene_blood_ddctbl_lblty_am, 0) AS blood_deductible_amt,
           inpatient_deductible_amt + patient_coinsurance_amt + blood_deductible_amt AS total_patient_cost,
           clm_utlztn_day_cnt AS length_of_stay_days
    FROM identified_claims WHERE source_table = 'inpatient_claims'
),
carrier AS (
    SELECT patient_id, claim_id, '1' AS segment, claims_start_date, claims_end_date, primary_diagnosis_code,
           hcpcs_cd_1 AS primary_procedure_code, prf_physn_npi_1 AS provider_physician_npi,
           coalesce(line_nch_pmt_amt_1, 0) AS payment_amt,
           coalesce(line_bene_ptb_ddctbl_amt_1, 0) AS patient_deductible_amt,
           coalesce(line_coinsrnc_amt_1, 0) AS patient_coinsurance_amt,
           coalesce(line_bene_prmry_pyr_pd_amt_1, 0) AS primary_payer_paid_amt,
           coalesce(line_alowd_chrg_amt_1, 0) AS allowed_charge_amt,
           patient_deductible_amt + patient_coinsurance_amt AS total_patient_cost, snapshot_batch
    FROM identified_claims WHERE source_table LIKE 'carrier%'
),
service_lines AS (
    SELECT patient_id, claim_id, claims_start_date, snapshot_batch, line_number, provider_npi, procedure_code,
           coalesce(COLUMNS('_amt$'), 0)
    FROM (
        SELECT patient_id, claim_id, claims_start_date, snapshot_batch, unnest(range(1, 6)) AS line_number,
               unnest([*COLUMNS('^prf_physn_npi_')]) AS provider_npi,
               unnest([*COLUMNS('^hcpcs_cd_')]) AS procedure_code,
               unnest([*COLUMNS('^line_nch_pmt_amt_')]) AS payment_amt,
               unnest([*COLUMNS('^line_bene_ptb_ddctbl_amt_')]) AS patient_deductible_amt,
               unnest([*COLUMNS('^line_coinsrnc_amt_')]) AS patient_coinsurance_amt,
               unnest([*COLUMNS('^line_bene_prmry_pyr_pd_amt_')]) AS primary_payer_paid_amt,
               unnest([*COLUMNS('^line_alowd_chrg_amt_')]) AS allowed_charge_amt
        FROM identified_claims WHERE source_table LIKE 'carrier%')
    WHERE procedure_code IS NOT NULL OR coalesce(
        provider_npi, payment_amt, patient_deductible_amt, patient_coinsurance_amt, primary_payer_paid_amt,
        allowed_charge_amt) IS NOT NULL
),
claims AS (
    SELECT *, 'Inpatient' AS claim_category FROM inpatient
    UNION ALL BY NAME SELECT *, 'Carrier' AS claim_category, 0 AS length_of_stay_days FROM carrier
),
fact_with_batch AS (
    SELECT md5(claim_id || '-' || claim_category || '-' || coalesce(segment, '_dbt_utils_surrogate_key_null_'))
               AS medical_claim_pk,
           patient_id, claim_id, segment, claims_start_date, claims_end_date, payment_amt, total_patient_cost,
           primary_diagnosis_code, claim_category, length_of_stay_days,
           year(claims_start_date) - year(birth_date) AS patient_age_at_claim,
           payment_amt + total_patient_cost AS total_gross_claim_amt, description AS primary_diagnosis_description,
           birth_date, gender, state_code, snapshot_batch
    FROM claims LEFT JOIN beneficiaries USING (patient_id) LEFT JOIN icd9_codes ON icd9_code = primary_diagnosis_code
    WHERE year(claims_start_date) BETWEEN 2008 AND 2010
),
fact AS (SELECT * EXCLUDE (snapshot_batch) FROM fact_with_batch),
roles AS (
    SELECT * FROM (
        SELECT attending_physician_npi AS npi, 'attending' AS role, patient_id, claims_start_date, payment_amt
        FROM inpatient
        UNION ALL SELECT operating_physician_npi, 'operating', patient_id, claims_start_date, 0 FROM inpatient
        UNION ALL SELECT provider_physician_npi, 'carrier', patient_id, claims_start_date, payment_amt FROM carrier)
    WHERE npi IS NOT NULL
),
calendar AS (
    SELECT range::DATE AS date_actual, if(isodow(range) >= 6, 'Weekend', 'Weekday') AS day_type
    FROM range(DATE '2008-01-01', DATE '2010-12-31', INTERVAL 1 DAY)
),
enrolment AS (
    SELECT patient_id, year, coalesce(max(bene_hi_cvrage_tot_mons), 0) AS cover,
           coalesce(bool_or(COLUMNS('^sp_') = 1), false)
    FROM (SELECT desynpuf_id AS patient_id, * EXCLUDE (sp_state_code) FROM raw_beneficiaries) GROUP BY patient_id, year
),
member_years AS (
    SELECT s.patient_id, s.year, s.gender, s.state_code, s.vital_status, s.year - year(s.birth_date) AS age,
           least(greatest(cover, 0), 12)::BIGINT AS covered_months, condition_count,
           count(*) FILTER (claim_category = 'Inpatient') AS inpatient_count,
           count(*) FILTER (claim_category = 'Carrier') AS carrier_count,
           coalesce(sum(payment_amt), 0) AS total_payment,
           coalesce(sum(f.total_patient_cost), 0) AS total_patient_cost
    FROM yearly_snapshots s
    JOIN (SELECT *, list_sum([*COLUMNS('^sp_')]::INT[])::BIGINT AS condition_count FROM enrolment)
        USING (patient_id, year)
    LEFT JOIN fact f ON f.patient_id = s.patient_id AND year(claims_start_date) = s.year
    GROUP BY ALL
),
spans AS (SELECT * FROM inpatient WHERE admission_date <= discharge_date),
stay_starts AS (
    SELECT DISTINCT patient_id, admission_date AS stay_start FROM spans s
    WHERE NOT EXISTS (
        SELECT 1 FROM spans o
        WHERE o.patient_id = s.patient_id AND o.admission_date < s.admission_date
          AND o.discharge_date >= s.admission_date)
),
stay_rows AS (
    SELECT s.*, stay_start, max(discharge_date) OVER (PARTITION BY s.patient_id, stay_start) AS stay_end
    FROM spans s ASOF JOIN stay_starts t ON s.patient_id = t.patient_id AND admission_date >= stay_start
),
stays AS (
    SELECT patient_id, stay_start, stay_end,
           min(provider_institution_id) FILTER (discharge_date = stay_end) AS hospital_id,
           count(DISTINCT claim_id) AS claim_count, sum(payment_amt) AS total_payment,
           lead(stay_start) OVER (PARTITION BY patient_id ORDER BY stay_start) - stay_end AS days_to_next
    FROM stay_rows GROUP BY patient_id, stay_start, stay_end
)
