WITH forms AS (
    SELECT code, listed, claim_count, translate(replace(replace(code, ' ', ''), '.', ''),
           'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
    FROM (
        SELECT primary_diagnosis_code AS code, false AS listed, count(*) AS claim_count
        FROM claims ANTI JOIN icd9_codes ON icd9_code = primary_diagnosis_code GROUP BY 1
        UNION SELECT icd9_code, true, 0 FROM icd9_codes)
    WHERE code IS NOT NULL)
SELECT used.code AS primary_diagnosis_code, used.claim_count, count(known.code) AS candidate_count,
       if(count(known.code) = 1, min(known.code), NULL) AS repaired_code
FROM forms used LEFT JOIN forms known ON known.listed AND known.plain = used.plain
WHERE NOT used.listed GROUP BY 1, 2
