WITH readings AS (
    SELECT id, ingestion_time, max(percent_change_24h) AS reading,
           CASE WHEN reading >= 10 THEN 'up' WHEN reading <= -10 THEN 'down' ELSE 'calm' END AS direction
    FROM crypto_tickers WHERE ingestion_time IS NOT NULL AND isfinite(percent_change_24h)
    GROUP BY id, ingestion_time
)
SELECT id, ingestion_time, direction, reading AS percent_change_24h, lag(reading) OVER history AS previous_percent
FROM readings
WINDOW history AS (PARTITION BY id ORDER BY ingestion_time)
QUALIFY direction <> 'calm' AND direction IS DISTINCT FROM lag(direction) OVER history
