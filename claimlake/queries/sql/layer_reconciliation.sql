WITH fates AS (
    SELECT source_table, coalesce(clm_pmt_amt, line_nch_pmt_amt_1, 0) AS payment,
           CASE WHEN desynpuf_id IS NULL OR clm_id IS NULL THEN 'missing_id'
                WHEN clm_from_day IS NULL THEN 'no_date'
                WHEN year(clm_from_day) NOT BETWEEN 2008 AND 2010 THEN 'out_of_range'
                ELSE 'kept' END AS fate,
           greatest((SELECT count(*) FROM icd9_codes WHERE icd9_code = icd9_dgns_cd_1), 1) AS copies
    FROM raw_rows WHERE source_table NOT LIKE 'beneficiary%')
SELECT source_table, fate, count(*) AS raw_rows, sum(if(fate = 'kept', copies, 0))::BIGINT AS fact_rows,
       sum(payment) AS raw_payment, sum(if(fate = 'kept', copies * payment, 0)) AS fact_payment
FROM fates GROUP BY source_table, fate
