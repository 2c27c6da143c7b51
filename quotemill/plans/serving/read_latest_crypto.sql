-- with: ticker_records, current_writes
SELECT write_id, position, is_current, id, symbol, name, rank,
       price_usd, volume_24h_usd, market_cap_usd, percent_change_24h
FROM ticker_records JOIN current_writes ON write_id = payload_id
WHERE origin = 'cache' AND channel = 'asset:latest_batch:crypto'
