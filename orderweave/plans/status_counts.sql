SELECT tenant_key, status, count(*) AS rows,
       sum(count(*)) OVER (PARTITION BY tenant_key) AS tenant_rows
FROM order_tb
GROUP BY tenant_key, status
