WITH pending AS (
  SELECT o.tenant_key, o.order_id
  FROM order_tb o
  WHERE o.status = 'N'
    AND NOT EXISTS (SELECT 1 FROM shipment_tb s WHERE s.order_id = o.order_id AND s.tenant_key = o.tenant_key)
), ranked AS (
  SELECT tenant_key, order_id, row_number() OVER (PARTITION BY tenant_key ORDER BY order_id) - 1 AS place
  FROM pending
)
SELECT tenant_key, order_id, CAST(place AS BIGINT) AS place, CAST(place // 100 + 1 AS INTEGER) AS chunk_no
FROM ranked WHERE place // 100 + 1 <= 50
