SELECT o.order_id, o.tenant_key, o.user_id, o.item_id, o.name, o.address, o.item_name, o.price,
       CASE WHEN EXISTS (SELECT 1 FROM shipment_tb s WHERE s.order_id = o.order_id AND s.tenant_key = o.tenant_key)
            THEN 'Y' ELSE o.status END AS status,
       o.create_time
FROM order_tb o
