SELECT state_code, year, count(*) AS member_count,
       count(*) FILTER (inpatient_count > 0 OR carrier_count > 0) AS claimant_count,
       sum(covered_months)::BIGINT AS member_months, sum(m.total_payment) AS total_payment,
       sum(m.total_payment) / nullif(member_months, 0) AS payment_per_month,
       sum(total_patient_cost) / nullif(member_months, 0) AS patient_cost_per_month
FROM member_years m GROUP BY 1, 2
