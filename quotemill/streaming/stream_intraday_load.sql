-- with: winning_snapshots, named_snapshots
SELECT * EXCLUDE ingestion_time FROM winning_snapshots
UNION ALL
SELECT * FROM named_snapshots ANTI JOIN winning_snapshots USING (asset_type, symbol, snapshot_ts)
