WITH l AS (
  SELECT line_id, log_file, line, regexp_replace(line, '\r$', '') AS body FROM run_log
),
p AS (
  SELECT *, list_transform(string_split(body, ' | '), lambda x: trim(x, ' ')) AS pc FROM l
),
ok AS (
  SELECT * FROM p
  WHERE NOT regexp_matches(line, '^[\t ]')
    AND len(pc) = 10
    AND regexp_full_match(pc[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
    AND try_strptime(pc[1], '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL
    AND list_bool_and(list_transform(pc[6:9], lambda x: x = '-' OR (regexp_full_match(x, '[+-]?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL)))
),
h AS (
  SELECT line_id, log_file,
         CAST(strptime(pc[1], '%Y-%m-%d %H:%M:%S.%g') AS TIMESTAMP) AS ts,
         nullif(pc[2], '-') AS if_id, nullif(pc[3], '-') AS tx_id, nullif(pc[4], '-') AS step,
         nullif(pc[5], '-') AS result,
         CAST(nullif(pc[6], '-') AS BIGINT) AS ok, CAST(nullif(pc[7], '-') AS BIGINT) AS skip,
         CAST(nullif(pc[8], '-') AS BIGINT) AS fail, CAST(nullif(pc[9], '-') AS BIGINT) AS elapsed_ms,
         nullif(pc[10], '-') AS detail
  FROM ok
),
s AS (
  SELECT *, CASE WHEN step = 'START' AND regexp_extract(coalesce(detail, ''), 'txId=(\S+)', 1) <> ''
                 THEN regexp_extract(detail, 'txId=(\S+)', 1) END AS start_full
  FROM h
),
keyed AS (
  SELECT line_id,
         last_value(start_full IGNORE NULLS) OVER (
           PARTITION BY if_id, tx_id ORDER BY ts, line_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS full_tx_id
  FROM s WHERE if_id IS NOT NULL AND tx_id IS NOT NULL
)
SELECT s.line_id, log_file, ts, if_id, tx_id, keyed.full_tx_id, step, result, ok, skip, fail, elapsed_ms, detail
FROM s LEFT JOIN keyed USING (line_id)
