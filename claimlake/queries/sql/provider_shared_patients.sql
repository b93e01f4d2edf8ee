WITH treated AS (SELECT npi, patient_id, count(*) OVER (PARTITION BY npi) AS patients FROM roles GROUP BY 1, 2)
SELECT a.npi AS npi_a, b.npi AS npi_b, count(*) AS shared_patients,
       count(*) / (a.patients + b.patients - count(*)) AS jaccard
FROM treated a JOIN treated b ON a.patient_id = b.patient_id AND a.npi < b.npi
GROUP BY a.npi, b.npi, a.patients, b.patients HAVING count(*) >= 3
