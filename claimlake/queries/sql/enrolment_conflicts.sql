WITH pairs AS (SELECT patient_id, a, b FROM snapshots a JOIN snapshots b USING (patient_id))
SELECT patient_id, 'birth_date_differs' AS conflict FROM pairs WHERE a.birth_date <> b.birth_date
UNION SELECT patient_id, 'death_date_differs' FROM pairs WHERE a.death_date <> b.death_date
UNION SELECT patient_id, 'gender_differs' FROM pairs WHERE a.gender = 'Male' AND b.gender = 'Female'
UNION SELECT patient_id, 'two_states_in_a_year' FROM pairs
      WHERE a.snapshot_year = b.snapshot_year AND a.state_code <> b.state_code
UNION SELECT patient_id, 'enrolled_after_death' FROM snapshots
      GROUP BY patient_id HAVING max(snapshot_year::INT) > year(max(death_date))
