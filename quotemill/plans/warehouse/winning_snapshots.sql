-- The delivery that counts for each asset and instant.
-- with: staged_snapshots
SELECT * EXCLUDE name FROM staged_snapshots WHERE snapshot_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY asset_type, symbol, snapshot_ts
    ORDER BY ingestion_time DESC NULLS LAST, close_price DESC NULLS LAST, volume DESC NULLS LAST,
             volume_usd DESC NULLS LAST, return_24h DESC NULLS LAST) = 1
