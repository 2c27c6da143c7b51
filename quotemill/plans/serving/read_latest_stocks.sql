-- with: bar_records, current_writes
SELECT write_id, position, is_current, symbol, name, datetime, open, high, low, close, volume, volume_usd, return_24h
FROM bar_records JOIN current_writes ON write_id = payload_id
WHERE origin = 'cache' AND channel = 'asset:latest_batch:stock'
