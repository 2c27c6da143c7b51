-- with: winning_snapshots, named_snapshots
SELECT asset_type, symbol, snapshot_ts, if(stored.symbol IS NULL, 'insert', 'update') AS action,
       stored.close_price AS old_close_price,
       changed.close_price, changed.volume, changed.volume_usd, changed.return_24h
FROM (SELECT * EXCLUDE ingestion_time FROM winning_snapshots EXCEPT SELECT * FROM named_snapshots) changed
LEFT JOIN named_snapshots stored USING (asset_type, symbol, snapshot_ts)
