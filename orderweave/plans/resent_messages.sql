WITH m AS (
  SELECT msg_id, any_value(tenant_key) AS tenant_key, any_value(occurred_at) AS occurred_at, any_value(payload) AS payload
  FROM order_messages GROUP BY msg_id
), g AS (
  SELECT *, count(*) OVER (PARTITION BY tenant_key, payload) AS n,
         first_value(msg_id) OVER (PARTITION BY tenant_key, payload ORDER BY occurred_at, msg_id) AS original_msg_id
  FROM m WHERE octet_length(payload) > 0
)
SELECT msg_id, tenant_key, original_msg_id, n - 1 AS copies FROM g WHERE n >= 2 AND msg_id <> original_msg_id
