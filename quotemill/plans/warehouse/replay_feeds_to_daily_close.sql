-- with: stage_crypto_feed, stage_stock_feed
SELECT asset_type, symbol, (instant AT TIME ZONE 'UTC')::DATE AS price_date, close_price, volume, volume_usd, return_1d
FROM (
    SELECT 'crypto' AS asset_type, symbol, ingestion_time AS instant, ingestion_time, price_usd AS close_price,
           volume_24h_usd / nullif(price_usd, 0) AS volume, volume_24h_usd AS volume_usd,
           percent_change_24h / 100 AS return_1d
    FROM stage_crypto_feed
    UNION ALL
    SELECT 'stock', symbol, datetime, ingestion_time, close_price, volume, volume_usd, return_24h FROM stage_stock_feed
)
QUALIFY row_number() OVER (
    PARTITION BY asset_type, symbol, price_date
    ORDER BY instant DESC, ingestion_time DESC, close_price DESC NULLS LAST, volume DESC NULLS LAST,
             volume_usd DESC NULLS LAST, return_1d DESC NULLS LAST) = 1
