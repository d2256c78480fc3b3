WITH rows AS (SELECT * FROM order_tb WHERE NOT (item_id IS NULL OR regexp_matches(item_id, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$'))),
per_item AS (SELECT tenant_key, item_id, count(*) AS rows FROM rows GROUP BY tenant_key, item_id),
names AS (
  SELECT tenant_key, item_id, item_name,
         row_number() OVER (PARTITION BY tenant_key, item_id ORDER BY count(*) DESC, item_name) AS r
  FROM rows WHERE item_name IS NOT NULL GROUP BY tenant_key, item_id, item_name
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY tenant_key ORDER BY rows DESC, item_id) AS INTEGER) AS rank FROM per_item
)
SELECT r.tenant_key, r.rank, r.item_id, r.rows, n.item_name
FROM ranked r LEFT JOIN names n ON n.tenant_key = r.tenant_key AND n.item_id = r.item_id AND n.r = 1
WHERE r.rank <= 10
