SELECT claim_category, gender, count(*) AS claim_count,
       if(count(DISTINCT age) > 1, regr_slope(cost, age), NULL) AS slope,
       if(count(DISTINCT age) > 1, regr_intercept(cost, age), NULL) AS intercept,
       if(count(DISTINCT age) > 1 AND count(DISTINCT cost) > 1, corr(cost, age) ** 2, NULL) AS r_squared
FROM (SELECT *, patient_age_at_claim AS age, round(total_patient_cost, 2) AS cost FROM fact)
WHERE age IS NOT NULL GROUP BY 1, 2
