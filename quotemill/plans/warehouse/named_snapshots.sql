-- The stored fact, with class and symbol in place of the id.
SELECT asset_type, symbol, snapshot_ts, close_price, volume, volume_usd, return_24h
FROM intraday_price_fact JOIN asset_dim USING (asset_id)
