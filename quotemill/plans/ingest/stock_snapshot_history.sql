-- with: complete_bars, quote_figures
SELECT bar.symbol, bar_ts, name, close, trunc(volume)::BIGINT AS volume, quote_id, volume_usd, return_24h
FROM (SELECT DISTINCT ON (symbol, bar_ts) * FROM complete_bars ORDER BY volume DESC, close DESC) bar
JOIN stock_universe USING (symbol)
LEFT JOIN quote_figures quote
    ON quote.symbol = bar.symbol
    AND fetched_at <= bar_ts + INTERVAL 5 MINUTE
    AND (fetched_at AT TIME ZONE 'UTC')::DATE >= (bar_ts AT TIME ZONE 'UTC')::DATE
QUALIFY row_number() OVER (PARTITION BY bar.symbol, bar_ts ORDER BY fetched_at DESC, quote_id DESC) = 1
