SELECT state_code, year, count(*) AS member_count, sum(total_payment) AS observed_payment,
       sum(usual) AS expected_payment,
       if(expected_payment > 0.005, observed_payment / expected_payment, NULL) AS spend_ratio
FROM (SELECT *, avg(total_payment) OVER (PARTITION BY year, gender, floor(age / 5)) AS usual FROM member_years)
GROUP BY 1, 2
