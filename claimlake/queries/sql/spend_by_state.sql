SELECT state_code, count(*) AS claim_count, sum(payment_amt) AS total_payment FROM fact GROUP BY 1
