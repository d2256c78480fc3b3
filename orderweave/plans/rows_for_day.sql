WITH busiest AS (
  SELECT tenant_key FROM order_tb GROUP BY tenant_key ORDER BY count(*) DESC, tenant_key LIMIT 1
), both_kinds AS (
  SELECT 'order' AS kind, order_id AS id, order_id, item_id, address, create_time AS registered_at
  FROM order_tb WHERE tenant_key = (SELECT tenant_key FROM busiest)
    AND create_time >= TIMESTAMP '2026-03-15 00:00:00' AND create_time < TIMESTAMP '2026-03-16 00:00:00'
  UNION ALL
  SELECT 'shipment', shipment_id, order_id, item_id, address, create_date
  FROM shipment_tb WHERE tenant_key = (SELECT tenant_key FROM busiest)
    AND create_date >= TIMESTAMP '2026-03-15 00:00:00' AND create_date < TIMESTAMP '2026-03-16 00:00:00'
)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY id, order_id) AS seq, id, order_id, item_id, address, registered_at
FROM both_kinds
