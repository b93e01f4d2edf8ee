SELECT m.year, condition_name, count(*) FILTER (has_it) AS member_count, member_count / count(*) AS prevalence,
       avg(total_payment) FILTER (has_it) AS avg_payment_with,
       avg(total_payment) FILTER (NOT has_it) AS avg_payment_without
FROM member_years m
JOIN (UNPIVOT enrolment ON COLUMNS('^sp_') INTO NAME condition_name VALUE has_it) USING (patient_id, year)
GROUP BY 1, 2
