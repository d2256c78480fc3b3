SELECT CAST(date_trunc('week', ts) AS DATE) AS week, if_id, step,
       nullif(regexp_extract(coalesce(detail, ''), 'EAI-[0-9]{4}', 0), '') AS error_code,
       count(*) AS lines, count(*) FILTER (WHERE result = 'FAIL') AS failed
FROM ({{load_run_history}}) h
WHERE step IS NOT NULL AND step NOT IN ('START', 'END')
GROUP BY 1, 2, 3, 4
