SELECT d.patient_id, discharge_date, count(DISTINCT claims_start_date) AS followup_days,
       min(claims_start_date) AS first_followup_date
FROM (SELECT DISTINCT patient_id, discharge_date FROM inpatient WHERE year(discharge_date) BETWEEN 2008 AND 2010) d
LEFT JOIN carrier c ON c.patient_id = d.patient_id AND claims_start_date - discharge_date BETWEEN 1 AND 14
GROUP BY 1, 2
