-- with: daily_returns
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY asset_type ORDER BY price_date) AS day,
           ceil(5 * row_number() OVER (PARTITION BY asset_type, price_date ORDER BY return_1d, asset_id)
                / count(*) OVER (PARTITION BY asset_type, price_date))::INT AS portfolio
    FROM daily_returns
), days AS (
    SELECT chosen.asset_type, held.price_date, chosen.portfolio, count(*) AS assets,
           count(outcome.return_1d) AS priced, avg(coalesce(outcome.return_1d, 0)) AS portfolio_return
    FROM numbered chosen
    JOIN (SELECT DISTINCT asset_type, day, price_date FROM numbered) held
        ON held.asset_type = chosen.asset_type AND held.day = chosen.day + 1
    LEFT JOIN numbered outcome ON outcome.asset_id = chosen.asset_id AND outcome.day = held.day
    GROUP BY ALL
)
SELECT *, 100 * product(1 + portfolio_return) OVER (PARTITION BY asset_type, portfolio ORDER BY price_date) AS equity
FROM days
