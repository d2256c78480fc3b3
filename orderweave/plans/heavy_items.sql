WITH rows AS (SELECT item_id FROM order_tb WHERE NOT (item_id IS NULL OR regexp_matches(item_id, '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$')))
SELECT item_id, count(*) AS est_rows FROM rows GROUP BY item_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM rows)
