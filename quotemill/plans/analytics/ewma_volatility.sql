-- with: daily_returns
SELECT asset_id, price_date, return_1d,
       sqrt(list_reduce(squares, lambda variance, square: 0.94 * variance + 0.06 * square)) AS volatility
FROM (
    SELECT *, list(return_1d * return_1d) OVER (PARTITION BY asset_id ORDER BY price_date) AS squares
    FROM daily_returns
)
