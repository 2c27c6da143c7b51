-- with: stage_crypto_feed, stage_stock_feed
WITH merged AS (
    SELECT * FROM (
        SELECT 'crypto' AS asset_type, symbol, ingestion_time AS snapshot_ts, ingestion_time, price_usd AS close_price,
               volume_24h_usd / nullif(price_usd, 0) AS volume, volume_24h_usd AS volume_usd,
               percent_change_24h / 100 AS return_24h
        FROM stage_crypto_feed
        UNION ALL
        SELECT 'stock', symbol, datetime, ingestion_time, close_price, volume, volume_usd, return_24h
        FROM stage_stock_feed
        UNION ALL
        SELECT asset_type, symbol, snapshot_ts, NULL, close_price, volume, volume_usd, return_24h
        FROM intraday_price_fact JOIN asset_dim USING (asset_id)
    )
    QUALIFY row_number() OVER (
        PARTITION BY asset_type, symbol, snapshot_ts
        ORDER BY ingestion_time DESC NULLS LAST, close_price DESC NULLS LAST, volume DESC NULLS LAST,
                 volume_usd DESC NULLS LAST, return_24h DESC NULLS LAST) = 1
), latest AS (
    SELECT asset_type, symbol, count(*) OVER asset AS snapshots, snapshot_ts,
           close_price, volume, volume_usd, return_24h
    FROM merged WINDOW asset AS (PARTITION BY asset_type, symbol)
    QUALIFY snapshot_ts = max(snapshot_ts) OVER asset
), places AS (
    SELECT asset_type, symbol,
           row_number() OVER (PARTITION BY asset_type ORDER BY abs(return_24h) DESC, symbol)::INT AS in_class,
           row_number() OVER (ORDER BY abs(return_24h) DESC, asset_type, symbol)::INT AS overall
    FROM latest WHERE NOT isnan(return_24h)
)
SELECT latest.*, if(in_class <= 10, in_class, NULL) AS class_position,
       if(overall <= 20, overall, NULL) AS overall_position
FROM latest LEFT JOIN places USING (asset_type, symbol)
