WITH maxima AS (
  SELECT t.tenant_key, 'order' AS id_kind, (SELECT max(order_id) FROM order_tb o WHERE o.tenant_key = t.tenant_key) AS max_id FROM tenants t
  UNION ALL
  SELECT t.tenant_key, 'shipment', (SELECT max(shipment_id) FROM shipment_tb s WHERE s.tenant_key = t.tenant_key) FROM tenants t
), decoded AS (
  SELECT *, CASE WHEN coalesce(regexp_matches(max_id, '^[A-Z][0-9]{9}$'), false) THEN (ascii(substr(max_id, 1, 1)) - 65) * 1000000000 + CAST(substr(max_id, 2) AS BIGINT) END AS max_index FROM maxima
), nxt AS (
  SELECT *, CASE WHEN max_id IS NULL THEN 0 WHEN max_index IS NOT NULL AND max_index + 1 < 26000000000 THEN max_index + 1 END AS next_index
  FROM decoded
)
SELECT tenant_key, id_kind, max_id, max_index, CASE WHEN next_index >= 0 AND next_index < 26000000000 THEN chr(CAST(65 + next_index // 1000000000 AS INTEGER)) || lpad(CAST(next_index % 1000000000 AS VARCHAR), 9, '0') END AS next_id,
       26000000000 - next_index AS remaining,
       CASE WHEN max_id IS NOT NULL AND max_index IS NULL THEN 'EAI-4002'
            WHEN next_index IS NULL THEN 'EAI-4003' END AS error_code
FROM nxt
