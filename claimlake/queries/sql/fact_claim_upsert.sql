WITH versions AS (SELECT *, snapshot_batch IS NOT DISTINCT FROM 'B' AS delivered FROM fact_with_batch)
SELECT medical_claim_pk, patient_id, claim_category, claims_start_date, payment_amt, total_patient_cost,
       CASE WHEN NOT delivered THEN 'kept'
            WHEN bool_and(delivered) OVER (PARTITION BY medical_claim_pk) THEN 'inserted'
            ELSE 'replaced' END AS merge_action
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY medical_claim_pk
    ORDER BY delivered DESC, claims_start_date DESC, payment_amt DESC, total_patient_cost DESC, patient_id DESC) = 1
