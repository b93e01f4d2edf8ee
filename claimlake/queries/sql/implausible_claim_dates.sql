SELECT * FROM (
    SELECT patient_id, claim_id, claim_category, payment_amt, unnest([
        if(claims_end_date < claims_start_date, 'ends_before_start', NULL),
        if(claims_start_date < birth_date, 'starts_before_birth', NULL),
        if(discharge_date < admission_date, 'discharge_before_admission',
           if(length_of_stay_days > discharge_date - admission_date + 1, 'more_days_than_stayed', NULL))]) AS fault
    FROM claims LEFT JOIN beneficiaries USING (patient_id))
WHERE fault IS NOT NULL
