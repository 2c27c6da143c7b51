-- with: complete_bars, quote_figures
SELECT bar.*, quote_id, volume_usd, return_24h
FROM (SELECT DISTINCT symbol, bar_ts, close, volume FROM complete_bars) bar
LEFT JOIN quote_figures quote
    ON quote.symbol = bar.symbol AND fetched_at >= bar_ts AND fetched_at < bar_ts + INTERVAL 5 MINUTE
