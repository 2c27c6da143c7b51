-- Both staging tables in the shape of the fact.
SELECT 'crypto' AS asset_type, symbol, name, ingestion_time AS snapshot_ts, ingestion_time, price_usd AS close_price,
       volume_24h_usd / nullif(price_usd, 0) AS volume, volume_24h_usd AS volume_usd,
       percent_change_24h / 100 AS return_24h
FROM crypto_tickers
UNION ALL
SELECT 'stock', symbol, name, datetime, ingestion_time, close_price, volume, volume_usd, return_24h FROM stock_ohlcv
