SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM (VALUES
    ('unique', 'medical_claim_pk',
     (SELECT count(*) FROM (SELECT 1 FROM fact GROUP BY medical_claim_pk HAVING count(medical_claim_pk) > 1))),
    ('not_null', 'medical_claim_pk', (SELECT count(*) FROM fact WHERE medical_claim_pk IS NULL)),
    ('accepted_range', 'payment_amt', (SELECT count(*) FROM fact WHERE payment_amt < -10000))
) AS results(test_name, column_name, failures)
