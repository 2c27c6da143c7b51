-- with: daily_close
SELECT 'config' AS schema_name, 'stock_universe_raw' AS object_name, 'table' AS kind, count(*) AS row_count
FROM stock_universe_raw
UNION ALL SELECT 'config', 'stock_universe', 'table', count(*) FROM stock_universe
UNION ALL SELECT 'stage', 'crypto_tickers', 'table', count(*) FROM crypto_tickers
UNION ALL SELECT 'stage', 'stock_ohlcv', 'table', count(*) FROM stock_ohlcv
UNION ALL SELECT 'dwh', 'asset_dim', 'table', count(*) FROM asset_dim
UNION ALL SELECT 'dwh', 'intraday_price_fact', 'table', count(*) FROM intraday_price_fact
UNION ALL SELECT 'dwh', 'daily_price_fact', 'view', count(*) FROM daily_close
