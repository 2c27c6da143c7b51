-- Five-minute bars from each valid trade, counted once.
SELECT symbol, to_timestamp(floor(epoch(trade_ts) / 300) * 300) AS bar_ts,
       first(price ORDER BY trade_ts, trade_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY trade_ts, trade_id) AS close, sum(quantity)::BIGINT AS volume, count(*) AS trades,
       sum(price * quantity) / sum(quantity) AS weighted_price
FROM (SELECT DISTINCT ON (trade_id) * FROM trade_prints)
WHERE isfinite(price) AND price > 0 AND quantity > 0
GROUP BY ALL
