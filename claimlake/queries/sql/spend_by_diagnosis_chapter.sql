WITH chapters(low, high, chapter) AS (VALUES
    ('001', '139', 'Infectious and parasitic'), ('140', '239', 'Neoplasms'),
    ('240', '279', 'Endocrine, metabolic and immune'), ('280', '289', 'Blood'), ('290', '319', 'Mental'),
    ('320', '389', 'Nervous system and sense organs'), ('390', '459', 'Circulatory'), ('460', '519', 'Respiratory'),
    ('520', '579', 'Digestive'), ('580', '629', 'Genitourinary'), ('630', '679', 'Pregnancy and childbirth'),
    ('680', '709', 'Skin'), ('710', '739', 'Musculoskeletal'), ('740', '759', 'Congenital'),
    ('760', '779', 'Perinatal'), ('780', '799', 'Symptoms and signs'), ('800', '999', 'Injury and poisoning'),
    ('E00', 'E99', 'External causes'), ('V01', 'V99', 'Other contact with health services'))
SELECT year(claims_start_date) AS claim_year, chapter, count(*) AS claim_count, sum(payment_amt) AS total_payment,
       total_payment / nullif(round(sum(total_payment) OVER (PARTITION BY claim_year), 2), 0) AS payment_share
FROM fact LEFT JOIN chapters ON regexp_extract(primary_diagnosis_code, '^.[0-9]{2}') BETWEEN low AND high
GROUP BY claim_year, chapter
