SELECT msg_id, count(*) AS deliveries,
       count(DISTINCT (tenant_key, occurred_at, payload)) = 1 AS identical
FROM order_messages GROUP BY msg_id HAVING count(*) > 1
