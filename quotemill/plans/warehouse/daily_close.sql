SELECT asset_id, (snapshot_ts AT TIME ZONE 'UTC')::DATE AS price_date, close_price, volume, volume_usd,
       return_24h AS return_1d
FROM intraday_price_fact
QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY asset_id, price_date)
