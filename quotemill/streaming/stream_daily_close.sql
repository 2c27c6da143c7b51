-- with: winning_snapshots
SELECT asset_type, symbol, (snapshot_ts AT TIME ZONE 'UTC')::DATE AS price_date, close_price, volume, volume_usd,
       return_24h AS return_1d
FROM winning_snapshots
QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY asset_type, symbol, price_date)
