WITH pending AS (
  SELECT o.tenant_key, o.order_id, o.item_id, o.address
  FROM order_tb o
  WHERE o.status = 'N'
    AND NOT EXISTS (SELECT 1 FROM shipment_tb s WHERE s.order_id = o.order_id AND s.tenant_key = o.tenant_key)
), read AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_key ORDER BY order_id) - 1 AS place,
         CASE WHEN (order_id IS NULL OR regexp_matches(order_id, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$')) OR (item_id IS NULL OR regexp_matches(item_id, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$')) THEN 'MISSING_ORDER_KEY'
              WHEN (address IS NULL OR regexp_matches(address, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$')) THEN 'MISSING_SHIPPING_ADDRESS'
              ELSE 'ACCEPTED' END AS outcome
  FROM pending
), counters AS (
  SELECT t.tenant_key, m.max_id FROM (SELECT DISTINCT tenant_key FROM pending) t
  LEFT JOIN (SELECT tenant_key, max(shipment_id) AS max_id FROM shipment_tb GROUP BY tenant_key) m USING (tenant_key)
), starts AS (
  SELECT tenant_key, CASE WHEN max_id IS NULL THEN 0 ELSE CASE WHEN coalesce(regexp_matches(max_id, '^[A-Z][0-9]{9}$'), false) THEN (ascii(substr(max_id, 1, 1)) - 65) * 1000000000 + CAST(substr(max_id, 2) AS BIGINT) END + 1 END AS next_index
  FROM counters WHERE max_id IS NULL OR coalesce(regexp_matches(max_id, '^[A-Z][0-9]{9}$'), false)
), accepted AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.tenant_key ORDER BY r.order_id) - 1 AS k
  FROM read r WHERE place < 5000 AND outcome = 'ACCEPTED'
)
SELECT CASE WHEN (s.next_index + a.k) >= 0 AND (s.next_index + a.k) < 26000000000 THEN chr(CAST(65 + (s.next_index + a.k) // 1000000000 AS INTEGER)) || lpad(CAST((s.next_index + a.k) % 1000000000 AS VARCHAR), 9, '0') END AS shipment_id, a.tenant_key, a.order_id, a.item_id, a.address,
       CAST(a.place // 100 + 1 AS INTEGER) AS chunk_no
FROM accepted a JOIN starts s USING (tenant_key)
