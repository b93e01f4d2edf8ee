WITH hospital_days AS (
    SELECT hospital_id, unnest(range(DATE '2008-01-01', DATE '2011-01-01', INTERVAL 1 DAY))::DATE AS night
    FROM (SELECT DISTINCT provider_institution_id AS hospital_id FROM spans WHERE hospital_id IS NOT NULL)
), nights AS (
    SELECT hospital_id, night, count(DISTINCT patient_id) AS patients
    FROM hospital_days LEFT JOIN spans
      ON provider_institution_id = hospital_id AND night >= admission_date AND night < discharge_date
    GROUP BY 1, 2)
SELECT hospital_id, date_trunc('month', night)::DATE AS month, sum(patients)::BIGINT AS patient_nights,
       avg(patients) AS avg_patients, max(patients) AS peak_patients
FROM nights GROUP BY 1, 2
