WITH h AS ({{load_run_history}}),
runs AS (
  SELECT full_tx_id,
         bool_or(step = 'START') AS has_start, bool_or(step = 'END') AS has_end,
         arg_min(if_id, ts) FILTER (WHERE step = 'START') AS if_id,
         min(ts) FILTER (WHERE step = 'START') AS started_at,
         arg_max(step, (ts, line_id)) AS last_step,
         arg_max(result, (ts, line_id)) AS last_result,
         count(*) AS lines
  FROM h WHERE full_tx_id IS NOT NULL
  GROUP BY full_tx_id
)
SELECT full_tx_id, if_id, started_at, last_step, last_result, lines FROM runs WHERE has_start AND NOT has_end
