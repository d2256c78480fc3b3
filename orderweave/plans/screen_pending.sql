WITH pending AS (
  SELECT o.tenant_key, o.order_id, o.item_id, o.address, o.create_time
  FROM order_tb o
  WHERE o.status = 'N'
    AND NOT EXISTS (SELECT 1 FROM shipment_tb s WHERE s.order_id = o.order_id AND s.tenant_key = o.tenant_key)
)
SELECT tenant_key, order_id,
       CASE WHEN (order_id IS NULL OR regexp_matches(order_id, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$')) OR (item_id IS NULL OR regexp_matches(item_id, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$')) THEN 'MISSING_ORDER_KEY'
            WHEN (address IS NULL OR regexp_matches(address, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$')) THEN 'MISSING_SHIPPING_ADDRESS'
            ELSE 'ACCEPTED' END AS outcome
FROM pending
