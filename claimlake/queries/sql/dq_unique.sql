SELECT medical_claim_pk, count(*) AS n_records FROM fact GROUP BY 1 HAVING count(*) > 1
