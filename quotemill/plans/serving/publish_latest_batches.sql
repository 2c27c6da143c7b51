-- with: staged_snapshots
SELECT 'asset:latest_batch:' || asset_type AS cache_key, ingestion_time, symbol, name,
       if(asset_type = 'stock', snapshot_ts, NULL) AS bar_time, close_price AS price, volume_usd
FROM staged_snapshots
QUALIFY ingestion_time = max(ingestion_time) OVER (PARTITION BY asset_type)
