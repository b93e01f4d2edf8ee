WITH RECURSIVE contents AS (
    SELECT DISTINCT clm_id, code FROM (
        SELECT clm_id, unnest([*COLUMNS('^icd9_dgns_cd_')]) AS code FROM inpatient_claims
        WHERE desynpuf_id IS NOT NULL AND clm_id IS NOT NULL)
    WHERE code IS NOT NULL
), population AS (SELECT count(DISTINCT clm_id) FROM contents),
subsets AS (
    SELECT clm_id, [code] AS items, count(*) OVER (PARTITION BY code) AS claims FROM contents
    UNION ALL
    SELECT s.clm_id, list_append(items, code), count(*) OVER (PARTITION BY items, code)
    FROM subsets s JOIN contents c ON c.clm_id = s.clm_id AND code > items[-1] WHERE claims >= 3)
SELECT array_to_string(items, '|') AS codes, len(items) AS set_size, count(*) AS claim_count,
       count(*) / (FROM population) AS support
FROM subsets GROUP BY items HAVING count(*) >= 3 AND count(*) * 1000 >= (FROM population)
