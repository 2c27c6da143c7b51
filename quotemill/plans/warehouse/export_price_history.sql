SELECT symbol, snapshot_ts, asset_type, name,
       if(isfinite(close_price), close_price, NULL) AS close_price, if(isfinite(volume), volume, NULL) AS volume,
       if(isfinite(volume_usd), volume_usd, NULL) AS volume_usd,
       if(isfinite(return_24h), return_24h, NULL) AS return_24h
FROM intraday_price_fact JOIN asset_dim USING (asset_id)
WHERE asset_type = 'crypto'
  AND snapshot_ts BETWEEN TIMESTAMPTZ '2024-03-06 18:00:00+00' AND TIMESTAMPTZ '2024-03-13 18:00:00+00'
