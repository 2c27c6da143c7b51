WITH caps AS (
    SELECT DISTINCT ON (id, price_date) id, (ingestion_time AT TIME ZONE 'UTC')::DATE AS price_date, market_cap_usd
    FROM crypto_tickers WHERE ingestion_time IS NOT NULL AND isfinite(market_cap_usd) AND market_cap_usd > 0
    ORDER BY ingestion_time DESC, market_cap_usd DESC
), ranked AS (
    SELECT *, market_cap_usd / sum(market_cap_usd) OVER (PARTITION BY price_date) AS share,
           rank() OVER (PARTITION BY price_date ORDER BY market_cap_usd DESC) AS cap_rank
    FROM caps
)
SELECT today.*, yesterday.cap_rank - today.cap_rank AS rank_gain
FROM ranked today LEFT JOIN ranked yesterday ON yesterday.id = today.id AND yesterday.price_date = today.price_date - 1
