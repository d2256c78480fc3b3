WITH busiest AS (
  SELECT tenant_key FROM order_tb GROUP BY tenant_key ORDER BY count(*) DESC, tenant_key LIMIT 1
), pending AS (
  SELECT o.order_id, o.item_id, o.address
  FROM order_tb o
  WHERE o.status = 'N' AND o.tenant_key = (SELECT tenant_key FROM busiest)
    AND NOT EXISTS (SELECT 1 FROM shipment_tb s WHERE s.order_id = o.order_id AND s.tenant_key = o.tenant_key)
), cursor AS (
  SELECT max(order_id) AS after FROM (SELECT order_id FROM pending ORDER BY order_id LIMIT 50)
)
SELECT order_id, item_id, address FROM pending
WHERE order_id > (SELECT after FROM cursor)
ORDER BY order_id LIMIT 100
