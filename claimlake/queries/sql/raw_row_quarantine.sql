WITH checked AS (SELECT desynpuf_id AS patient_id, clm_id::VARCHAR AS claim_id, * FROM raw_rows)
SELECT source_table, patient_id, claim_id, column_name, 'bad_date' AS reason, number::VARCHAR AS raw_value
FROM (UNPIVOT checked ON COLUMNS('_dt$') INTO NAME column_name VALUE number)
WHERE number NOT BETWEEN 10000000 AND 99999999 OR try_strptime(number::VARCHAR, '%Y%m%d') IS NULL
UNION ALL
SELECT source_table, patient_id, claim_id, 'desynpuf_id', 'missing_id', NULL FROM checked WHERE patient_id IS NULL
UNION ALL
SELECT source_table, patient_id, claim_id, 'clm_id', 'missing_id', NULL
FROM checked WHERE claim_id IS NULL AND source_table NOT LIKE 'beneficiary%'
