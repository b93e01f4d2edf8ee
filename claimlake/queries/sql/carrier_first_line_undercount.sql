SELECT date_trunc('month', claims_start_date)::DATE AS claim_month, count(*) AS line_count,
       count(*) FILTER (line_number > 1) AS ignored_line_count,
       sum(if(line_number = 1, payment_amt, 0)) AS first_line_payment, sum(payment_amt) AS all_lines_payment,
       first_line_payment / nullif(round(all_lines_payment, 2), 0) AS captured_share
FROM service_lines WHERE year(claims_start_date) BETWEEN 2008 AND 2010 GROUP BY 1
