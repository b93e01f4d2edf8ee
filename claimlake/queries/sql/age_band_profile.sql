SELECT (floor(patient_age_at_claim / 5) * 5)::BIGINT AS age_band, count(*) AS claim_count,
       count(*) / (SELECT count(*) FROM fact) AS claim_share, avg(total_patient_cost) AS avg_patient_cost,
       max(total_patient_cost) AS max_patient_cost
FROM fact GROUP BY 1
