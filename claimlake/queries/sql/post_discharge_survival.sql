WITH followed AS (
    SELECT (floor((year(stay_end) - year(birth_date)) / 5) * 5)::BIGINT AS age_band, vital_status = 'Deceased' AS died,
           if(died, death_date, make_date(snapshot_year::INT, 12, 31)) - stay_end AS followup_days
    FROM beneficiaries JOIN (
        SELECT patient_id, arg_min(stay_end, stay_start) AS stay_end FROM stays
        WHERE year(stay_end) BETWEEN 2008 AND 2010 GROUP BY patient_id) USING (patient_id)),
days AS (
    SELECT age_band, followup_days,
           (sum(count(*)) OVER (PARTITION BY age_band ORDER BY followup_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (died) AS death_count, count(*) FILTER (NOT died) AS censored_count
    FROM followed WHERE followup_days >= 0 GROUP BY age_band, followup_days)
SELECT *, product(1 - death_count / at_risk) OVER (PARTITION BY age_band ORDER BY followup_days) AS survival FROM days
