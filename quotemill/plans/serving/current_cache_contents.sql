-- with: read_latest_crypto, read_latest_stocks, read_top_movers, cache_error_messages, current_writes
SELECT 'asset:latest_batch:crypto' AS cache_key, * EXCLUDE (write_id, is_current) FROM read_latest_crypto WHERE is_current
UNION ALL BY NAME
SELECT 'asset:latest_batch:stock' AS cache_key, * EXCLUDE (write_id, is_current) FROM read_latest_stocks WHERE is_current
UNION ALL BY NAME
SELECT 'asset:top_movers:' || scope AS cache_key, * EXCLUDE (write_id, is_current, scope)
FROM read_top_movers WHERE is_current
UNION ALL BY NAME
SELECT cache_key, message FROM cache_error_messages
WHERE write_id IS NULL OR write_id IN (SELECT write_id FROM current_writes WHERE is_current)
