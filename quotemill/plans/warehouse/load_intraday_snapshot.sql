-- with: winning_snapshots, named_snapshots
WITH fresh AS (
    SELECT * EXCLUDE ingestion_time FROM winning_snapshots WHERE ingestion_time > TIMESTAMPTZ '2024-03-13 17:50:00+00'
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM named_snapshots ANTI JOIN fresh USING (asset_type, symbol, snapshot_ts)
