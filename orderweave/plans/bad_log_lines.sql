WITH p AS (
  SELECT line_id, log_file, line,
         list_transform(string_split(regexp_replace(line, '\r$', ''), ' | '), lambda x: trim(x, ' ')) AS pc
  FROM run_log
),
v AS (
  SELECT *,
         regexp_full_match(pc[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
           AND try_strptime(pc[1], '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL AS time_ok,
         regexp_full_match(substr(line, 1, 23), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
           AND try_strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL AS head_ok,
         list_bool_and(list_transform(pc[6:9], lambda x: x = '-' OR (regexp_full_match(x, '[+-]?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL))) AS num_ok
  FROM p
)
SELECT line_id, log_file,
       CASE WHEN regexp_matches(line, '^[\t ]') THEN 'CONTINUATION'
            WHEN NOT head_ok THEN 'BAD_TIME'
            WHEN len(pc) <> 10 THEN 'FIELD_COUNT'
            ELSE 'BAD_NUMBER' END AS reason,
       line
FROM v
WHERE regexp_matches(line, '^[\t ]') OR NOT head_ok OR len(pc) <> 10 OR NOT time_ok OR NOT coalesce(num_ok, false)
