SELECT column_name, (SELECT count(*) FROM fact) AS row_count, failures, if(failures = 0, 'pass', 'fail') AS status
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM fact) ON COLUMNS(*) INTO NAME column_name VALUE failures)
