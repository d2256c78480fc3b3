SELECT o.tenant_key, o.order_id, o.item_id, o.address
FROM order_tb o
WHERE o.status = 'N'
  AND NOT EXISTS (SELECT 1 FROM shipment_tb s WHERE s.order_id = o.order_id AND s.tenant_key = o.tenant_key)
