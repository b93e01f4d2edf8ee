SELECT procedure_code, provider_npi, line_count, count(*) OVER peers AS peer_count, avg_allowed,
       median(avg_allowed) OVER peers AS peer_median, avg_allowed / peer_median AS charge_ratio
FROM (
    SELECT procedure_code, provider_npi, count(*) AS line_count, avg(allowed_charge_amt) AS avg_allowed
    FROM service_lines WHERE procedure_code IS NOT NULL AND provider_npi IS NOT NULL AND allowed_charge_amt > 0
    GROUP BY 1, 2 HAVING count(*) >= 3)
WINDOW peers AS (PARTITION BY procedure_code)
QUALIFY peer_count >= 5 AND round(charge_ratio, 6) >= 2
