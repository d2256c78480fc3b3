WITH first AS (SELECT order_id, tenant_key, min(create_date) AS shipped_at FROM shipment_tb GROUP BY order_id, tenant_key),
lat AS (
  SELECT o.tenant_key, o.create_time, epoch(f.shipped_at - o.create_time) / 60.0 AS latency
  FROM (SELECT DISTINCT order_id, tenant_key, create_time FROM order_tb) o JOIN first f USING (order_id, tenant_key)
)
SELECT tenant_key, CAST(date_trunc('week', create_time) AS DATE) AS week, count(*) AS shipments,
       avg(latency) AS mean_minutes, max(latency) AS max_minutes
FROM lat GROUP BY tenant_key, CAST(date_trunc('week', create_time) AS DATE)
