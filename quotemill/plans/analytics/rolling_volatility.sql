-- with: daily_returns
SELECT asset_id, price_date, return_1d,
       count(*) OVER last_week AS days_7, stddev_samp(return_1d) OVER last_week AS volatility_7,
       count(*) OVER last_month AS days_30, stddev_samp(return_1d) OVER last_month AS volatility_30
FROM daily_returns
WINDOW last_week AS (PARTITION BY asset_id ORDER BY price_date RANGE INTERVAL 6 DAY PRECEDING),
       last_month AS (PARTITION BY asset_id ORDER BY price_date RANGE INTERVAL 29 DAY PRECEDING)
