SELECT o.tenant_key, CAST(o.create_time AS DATE) AS day, count(*) AS orders,
       count(DISTINCT o.user_id) AS users, count(DISTINCT o.item_id) AS items,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM shipment_tb s WHERE s.order_id = o.order_id AND s.tenant_key = o.tenant_key
           AND CAST(s.create_date AS DATE) = CAST(o.create_time AS DATE))) AS shipped_same_day
FROM order_tb o GROUP BY o.tenant_key, CAST(o.create_time AS DATE)
