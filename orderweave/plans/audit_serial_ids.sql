WITH ids AS (
  SELECT 'order' AS id_kind, tenant_key, order_id AS id FROM order_tb
  UNION ALL
  SELECT 'shipment', tenant_key, shipment_id FROM shipment_tb
)
SELECT id_kind, tenant_key, id, CASE WHEN coalesce(regexp_matches(id, '^[A-Z][0-9]{9}$'), false) THEN (ascii(substr(id, 1, 1)) - 65) * 1000000000 + CAST(substr(id, 2) AS BIGINT) END AS id_index, NOT coalesce(regexp_matches(id, '^[A-Z][0-9]{9}$'), false) AS malformed FROM ids
