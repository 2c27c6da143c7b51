-- with: staged_snapshots
WITH latest AS (
    SELECT DISTINCT ON (asset_type, symbol) asset_type, symbol, name FROM staged_snapshots
    ORDER BY ingestion_time DESC NULLS LAST, name DESC NULLS LAST
)
SELECT asset_type, symbol,
       coalesce(
           stored.asset_id,
           (SELECT coalesce(max(asset_id), 0) FROM asset_dim)
               + row_number() OVER (PARTITION BY stored.asset_id IS NULL ORDER BY asset_type, symbol)
       ) AS asset_id,
       if(latest.symbol IS NULL, stored.name, latest.name) AS name, stored.asset_id IS NULL AS is_new
FROM asset_dim stored FULL JOIN latest USING (asset_type, symbol)
