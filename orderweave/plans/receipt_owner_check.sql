WITH t AS (
  SELECT tenant_key, regexp_replace(owner_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed FROM tenants
)
SELECT tenant_key, trimmed,
       CASE WHEN trimmed = '' THEN 'BLANK'
            WHEN regexp_matches(trimmed, '[/\\]') THEN 'SLASH'
            WHEN regexp_matches(trimmed, '[\x00-\x1F\x7F]') THEN 'CONTROL' END AS problem
FROM t
