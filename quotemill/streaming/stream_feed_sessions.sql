WITH ticks AS (
    SELECT *, ingestion_time - INTERVAL 10 MINUTE
               > lag(ingestion_time) OVER (PARTITION BY id ORDER BY ingestion_time) AS paused
    FROM crypto_tickers WHERE ingestion_time IS NOT NULL
)
SELECT id, min(ingestion_time) AS session_start, max(ingestion_time) AS session_end, count(*) AS ticks,
       count(*) - count(price_usd) AS unpriced_ticks
FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY id ORDER BY ingestion_time) AS pauses FROM ticks)
GROUP BY id, pauses
