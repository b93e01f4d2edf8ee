SELECT hospital_id, year(stay_end) AS discharge_year, count(*) AS stay_count,
       count(*) FILTER (days_to_next <= 30) AS readmission_count, readmission_count / count(*) AS readmission_rate
FROM stays WHERE stay_end BETWEEN DATE '2008-01-01' AND DATE '2010-12-01' GROUP BY 1, 2
