SELECT symbol, datetime, ingestion_time, close_price, volume, volume_usd, return_24h,
       count(*) OVER bar AS deliveries, count(DISTINCT close_price) OVER bar AS distinct_closes,
       min(ingestion_time) OVER bar AS first_ingestion_time
FROM stock_ohlcv
WINDOW bar AS (PARTITION BY symbol, datetime)
QUALIFY row_number() OVER (
    bar ORDER BY ingestion_time DESC NULLS LAST, close_price DESC NULLS LAST, volume DESC NULLS LAST,
                 volume_usd DESC NULLS LAST, return_24h DESC NULLS LAST) = 1
