WITH had AS (
    SELECT patient_id, primary_diagnosis_code AS code, count(*) OVER (PARTITION BY code) AS patients
    FROM fact WHERE code IS NOT NULL GROUP BY 1, 2
), population AS (SELECT count(DISTINCT patient_id) FROM had)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS patient_count, a.patients AS patients_a,
       b.patients AS patients_b, count(*) * (FROM population) / (a.patients * b.patients) AS lift
FROM had a JOIN had b ON a.patient_id = b.patient_id AND a.code < b.code
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 5 AND count(*) * 1000 >= (FROM population)
