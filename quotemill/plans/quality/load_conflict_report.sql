-- with: staged_snapshots
SELECT asset_type || '_name' AS kind, symbol, count(*) AS conflicts
FROM (SELECT DISTINCT asset_type, symbol, name FROM staged_snapshots)
GROUP BY ALL HAVING conflicts > 1
UNION ALL
SELECT 'crypto_tick', symbol, count(*)
FROM (SELECT symbol FROM crypto_tickers QUALIFY count(ingestion_time) OVER (PARTITION BY symbol, ingestion_time) > 1)
GROUP BY symbol
UNION ALL
SELECT 'company', symbol, count(*) FROM stock_universe_raw GROUP BY symbol HAVING count(symbol) > 1
