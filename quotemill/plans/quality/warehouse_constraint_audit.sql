SELECT rule, count(bad) AS checked_rows, count(*) FILTER (bad) AS bad_rows
FROM unnest([
    'dim_required', 'dim_type', 'dim_unique', 'fact_required', 'fact_unique', 'fact_asset',
    'universe_key', 'company_key', 'crypto_required', 'crypto_asset', 'stock_required', 'stock_asset'
]) rules (rule)
LEFT JOIN (
    SELECT 'dim_required' AS rule, asset_id IS NULL OR asset_type IS NULL OR symbol IS NULL AS bad FROM asset_dim
    UNION ALL
    SELECT 'dim_type', coalesce(asset_type, '') NOT IN ('crypto', 'stock') FROM asset_dim
    UNION ALL
    SELECT 'dim_unique',
           count(*) OVER (PARTITION BY asset_id) > 1 OR count(*) OVER (PARTITION BY asset_type, symbol) > 1
    FROM asset_dim
    UNION ALL
    SELECT 'fact_required', asset_id IS NULL OR snapshot_ts IS NULL FROM intraday_price_fact
    UNION ALL
    SELECT 'fact_unique', count(*) OVER (PARTITION BY asset_id, snapshot_ts) > 1 FROM intraday_price_fact
    UNION ALL
    SELECT 'fact_asset', NOT EXISTS (FROM asset_dim WHERE asset_id = fact.asset_id) FROM intraday_price_fact fact
    UNION ALL
    SELECT 'universe_key', count(symbol) OVER (PARTITION BY symbol) <> 1 FROM stock_universe
    UNION ALL
    SELECT 'company_key', count(symbol) OVER (PARTITION BY symbol) <> 1 FROM stock_universe_raw
    UNION ALL
    SELECT 'crypto_required', id IS NULL OR symbol IS NULL FROM crypto_tickers
    UNION ALL
    SELECT 'crypto_asset', NOT EXISTS (FROM asset_dim WHERE asset_type = 'crypto' AND symbol = ticker.symbol)
    FROM crypto_tickers ticker
    UNION ALL
    SELECT 'stock_required', symbol IS NULL OR datetime IS NULL FROM stock_ohlcv
    UNION ALL
    SELECT 'stock_asset', NOT EXISTS (FROM asset_dim WHERE asset_type = 'stock' AND symbol = bar.symbol)
    FROM stock_ohlcv bar
) USING (rule)
GROUP BY rule
