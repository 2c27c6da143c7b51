-- with: daily_returns
WITH means AS (
    SELECT asset_type, price_date, count(*) AS assets, avg(return_1d) AS mean_return,
           price_date = min(price_date) OVER (PARTITION BY asset_type) AS is_first
    FROM daily_returns GROUP BY asset_type, price_date
)
SELECT * EXCLUDE is_first,
       100 * product(if(is_first, 1, 1 + mean_return)) OVER (PARTITION BY asset_type ORDER BY price_date) AS index_value
FROM means
