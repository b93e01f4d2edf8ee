SELECT coalesce(later.year, earlier.year + 1) AS to_year,
       CASE WHEN earlier.year IS NULL THEN 'joined'
            WHEN later.year IS NULL AND earlier.vital_status = 'Deceased' THEN 'died'
            WHEN later.year IS NULL THEN 'left'
            WHEN earlier.state_code IS DISTINCT FROM later.state_code THEN 'moved'
            ELSE 'stayed' END AS movement,
       earlier.state_code AS from_state, later.state_code AS to_state, count(*) AS patient_count
FROM yearly_snapshots earlier
FULL JOIN yearly_snapshots later ON later.patient_id = earlier.patient_id AND later.year = earlier.year + 1
WHERE to_year IN (2009, 2010) GROUP BY ALL
