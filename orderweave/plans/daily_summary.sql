SELECT CAST(ts AS DATE) AS day, if_id, count(*) AS runs,
       count(*) FILTER (WHERE result = 'SUCCESS') AS success,
       count(*) FILTER (WHERE result = 'PARTIAL') AS partial,
       count(*) FILTER (WHERE result = 'FAIL') AS fail,
       count(*) FILTER (WHERE result = 'ABORTED') AS aborted,
       CAST(coalesce(sum(ok), 0) AS BIGINT) AS ok_rows,
       CAST(coalesce(sum(skip), 0) AS BIGINT) AS skip_rows,
       CAST(coalesce(sum(fail), 0) AS BIGINT) AS fail_rows
FROM ({{load_run_history}}) h
WHERE step = 'END'
GROUP BY 1, 2
