WITH pending AS (
  SELECT o.tenant_key, o.order_id, o.item_id, o.address
  FROM order_tb o
  WHERE o.status = 'N'
    AND NOT EXISTS (SELECT 1 FROM shipment_tb s WHERE s.order_id = o.order_id AND s.tenant_key = o.tenant_key)
),
screened AS (
  SELECT *,
         CASE WHEN order_id IS NULL OR item_id IS NULL
                   OR regexp_full_match(order_id, '[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')
                   OR regexp_full_match(item_id, '[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')
              THEN 'MISSING_ORDER_KEY'
              WHEN address IS NULL
                   OR regexp_full_match(address, '[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')
              THEN 'MISSING_SHIPPING_ADDRESS'
              ELSE 'ACCEPTED' END AS outcome
  FROM pending
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY tenant_key ORDER BY order_id) AS rn FROM screened),
per AS (
  SELECT tenant_key,
         count(*) FILTER (WHERE outcome = 'ACCEPTED') AS accepted,
         count(*) FILTER (WHERE outcome = 'MISSING_ORDER_KEY') AS missing_key,
         count(*) FILTER (WHERE outcome = 'MISSING_SHIPPING_ADDRESS') AS missing_address,
         max((rn - 1) // 100 + 1) AS chunks
  FROM ranked WHERE rn <= 5000
  GROUP BY tenant_key
),
maxid AS (SELECT tenant_key, max(shipment_id) AS m FROM shipment_tb GROUP BY tenant_key),
joined AS (
  SELECT t.tenant_key,
         coalesce(p.accepted, 0) AS accepted,
         coalesce(p.missing_key, 0) AS missing_key,
         coalesce(p.missing_address, 0) AS missing_address,
         coalesce(p.chunks, 0) AS chunks,
         m.m IS NOT NULL AND NOT regexp_full_match(m.m, '[A-Z][0-9]{9}') AS bad
  FROM tenants t LEFT JOIN per p USING (tenant_key) LEFT JOIN maxid m USING (tenant_key)
)
SELECT tenant_key,
       CASE WHEN bad THEN 'FAIL' WHEN missing_key + missing_address > 0 THEN 'PARTIAL' ELSE 'SUCCESS' END AS result,
       CAST(CASE WHEN bad THEN 0 ELSE accepted END AS BIGINT) AS processed,
       CAST(missing_key + missing_address AS BIGINT) AS skipped,
       map_from_entries(list_filter([('MISSING_ORDER_KEY', missing_key), ('MISSING_SHIPPING_ADDRESS', missing_address)],
                                    lambda e: e[2] > 0)) AS skip_detail,
       CAST(chunks AS INTEGER) AS chunks,
       CASE WHEN bad THEN 'EAI-4002' END AS error_code
FROM joined
