WITH islands AS (
    SELECT *, year - row_number() OVER (
        PARTITION BY patient_id, birth_date, death_date, gender, vital_status, state_code ORDER BY year) AS island
    FROM yearly_snapshots)
SELECT patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY min(year)) AS version_no,
       min(year) AS from_year, max(year) AS to_year, birth_date, death_date, gender, vital_status, state_code,
       max(year) = max(max(year)) OVER (PARTITION BY patient_id) AS is_current
FROM islands GROUP BY patient_id, birth_date, death_date, gender, vital_status, state_code, island
