-- with: complete_bars, quote_figures
SELECT symbol, name, strftime(bar_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S+00:00') AS datetime,
       open, high, low, close, trunc(volume)::BIGINT AS volume, volume_usd, return_24h
FROM (SELECT * FROM stock_universe WHERE marketcap IS NOT NULL ORDER BY marketcap DESC, symbol LIMIT 10)
JOIN complete_bars USING (symbol)
LEFT JOIN (SELECT DISTINCT ON (symbol) * FROM quote_figures ORDER BY fetched_at DESC, quote_id DESC) USING (symbol)
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY bar_ts DESC, complete_bars.volume DESC, close DESC, high DESC, low DESC, open DESC) = 1
