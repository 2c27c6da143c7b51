-- with: daily_returns
WITH lists AS (
    SELECT price_date, scope, (row_number() OVER ranking)::INT AS position, asset_type, symbol, return_1d, volume_usd
    FROM (SELECT *, unnest([asset_type, 'all']) AS scope FROM daily_returns)
    WINDOW ranking AS (PARTITION BY price_date, scope ORDER BY abs(return_1d) DESC, asset_type, symbol)
    QUALIFY position <= if(scope = 'all', 20, 10)
)
SELECT *, (
    SELECT position FROM lists
    WHERE (scope, asset_type, symbol) = (today.scope, today.asset_type, today.symbol)
      AND price_date = (SELECT max(price_date) FROM lists WHERE scope = today.scope AND price_date < today.price_date)
) AS previous_position
FROM lists today
