WITH ids AS (
  SELECT 'order' AS id_kind, tenant_key, order_id AS id FROM order_tb
  UNION ALL
  SELECT 'shipment', tenant_key, shipment_id FROM shipment_tb
), good AS (
  SELECT DISTINCT id_kind, tenant_key, id, CASE WHEN coalesce(regexp_matches(id, '^[A-Z][0-9]{9}$'), false) THEN (ascii(substr(id, 1, 1)) - 65) * 1000000000 + CAST(substr(id, 2) AS BIGINT) END AS id_index FROM ids WHERE coalesce(regexp_matches(id, '^[A-Z][0-9]{9}$'), false)
), nb AS (
  SELECT *, lead(id) OVER w AS next_id, lead(id_index) OVER w AS next_index
  FROM good WINDOW w AS (PARTITION BY id_kind, tenant_key ORDER BY id_index)
)
SELECT id_kind, tenant_key, id AS gap_after_id, next_id, next_index - id_index - 1 AS missing
FROM nb WHERE next_index - id_index > 1
