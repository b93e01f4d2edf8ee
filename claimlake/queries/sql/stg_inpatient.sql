SELECT * FROM inpatient
