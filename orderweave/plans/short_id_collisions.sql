SELECT if_id, tx_id, count(DISTINCT full_tx_id) AS runs, min(ts) AS first_at, max(ts) AS last_at
FROM ({{load_run_history}}) h
WHERE step = 'START' AND full_tx_id IS NOT NULL
GROUP BY if_id, tx_id
HAVING count(DISTINCT full_tx_id) >= 2
