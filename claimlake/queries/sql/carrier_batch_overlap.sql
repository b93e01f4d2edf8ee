WITH a AS (SELECT * EXCLUDE (snapshot_batch) FROM carrier WHERE snapshot_batch = 'A'),
     b AS (SELECT * EXCLUDE (snapshot_batch) FROM carrier WHERE snapshot_batch = 'B'),
     differing AS ((FROM a EXCEPT FROM b) UNION (FROM b EXCEPT FROM a))
SELECT claim_id, rows_a, rows_b, payment_a, payment_b,
       if(claim_id IN (SELECT claim_id FROM differing), 'changed', 'same') AS status
FROM (SELECT claim_id, count(*) AS rows_a, sum(payment_amt) AS payment_a FROM a GROUP BY 1)
JOIN (SELECT claim_id, count(*) AS rows_b, sum(payment_amt) AS payment_b FROM b GROUP BY 1) USING (claim_id)
