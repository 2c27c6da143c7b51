-- with: complete_bars, quote_figures
SELECT symbol, name, marketcap, last_bar_ts, fetched_at AS quoted_at,
       CASE
           WHEN marketcap IS NULL THEN 'no_market_cap'
           WHEN symbol NOT IN (SELECT symbol FROM provider_bars) THEN 'no_bars'
           WHEN last_bar_ts IS NULL THEN 'no_complete_bar'
           WHEN fetched_at IS NULL THEN 'no_quote'
           WHEN volume_usd IS NULL OR return_24h IS NULL THEN 'incomplete_quote'
           ELSE 'ready'
       END AS status
FROM stock_universe
LEFT JOIN (SELECT symbol, max(bar_ts) AS last_bar_ts FROM complete_bars GROUP BY symbol) USING (symbol)
LEFT JOIN (SELECT DISTINCT ON (symbol) * FROM quote_figures ORDER BY fetched_at DESC, quote_id DESC) USING (symbol)
