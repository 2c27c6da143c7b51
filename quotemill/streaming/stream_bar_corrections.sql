-- with: winning_snapshots
SELECT asset_id, snapshot_ts, fact.close_price AS old_close_price, ingestion_time,
       winner.close_price, winner.volume, winner.volume_usd, winner.return_24h,
       (SELECT count(*) FROM stock_ohlcv WHERE symbol = winner.symbol AND datetime = winner.snapshot_ts) AS deliveries
FROM winning_snapshots winner
JOIN asset_dim USING (asset_type, symbol)
JOIN intraday_price_fact fact USING (asset_id, snapshot_ts)
WHERE asset_type = 'stock'
