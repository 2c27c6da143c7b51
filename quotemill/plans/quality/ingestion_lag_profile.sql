WITH arrivals AS (
    SELECT to_timestamp(floor(epoch(min(ingestion_time)) / 3600) * 3600) AS hour_start,
           (epoch_us(min(ingestion_time)) - epoch_us(datetime)) / 1e6 AS lag
    FROM stock_ohlcv WHERE ingestion_time IS NOT NULL
    GROUP BY symbol, datetime
)
SELECT hour_start, count(*) AS bars, count(*) FILTER (lag > 600) AS late_bars,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
       list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag, max(lag) AS max_lag
FROM arrivals GROUP BY hour_start
