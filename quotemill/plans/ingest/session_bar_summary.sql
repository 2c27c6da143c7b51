-- with: complete_bars
WITH final AS (
    SELECT DISTINCT ON (symbol, bar_ts) *, (bar_ts AT TIME ZONE 'UTC')::DATE AS price_date
    FROM complete_bars WHERE close > 0
    ORDER BY volume DESC, close DESC, high DESC, low DESC, open DESC
), steps AS (
    SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol, price_date ORDER BY bar_ts)) AS step FROM final
)
SELECT symbol, price_date, count(*) AS bars, arg_min(open, bar_ts) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, bar_ts) AS close, sum(volume) AS volume,
       sum(close * volume) / nullif(sum(volume), 0) AS weighted_price, sqrt(sum(step * step)) AS realized_volatility
FROM steps GROUP BY ALL
