WITH cols AS (
  SELECT unnest(['order_id', 'tenant_key', 'user_id', 'item_id', 'name', 'address', 'item_name', 'price', 'status']) AS column_name,
         unnest([order_id, tenant_key, user_id, item_id, name, address, item_name, price, status]) AS v
  FROM order_tb
)
SELECT column_name,
       count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE v IS NOT NULL AND regexp_full_match(v, '[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')) AS blanks,
       count(*) FILTER (WHERE v IS NOT NULL AND regexp_matches(v, '^[\x00-\x20]|[\x00-\x20]$')) AS untrimmed,
       CAST(max(length(v)) AS INTEGER) AS max_chars,
       CAST(max(strlen(v)) AS INTEGER) AS max_bytes,
       count(*) FILTER (WHERE strlen(v) > 100) AS over_limit,
       count(DISTINCT v) AS distinct
FROM cols
GROUP BY column_name
