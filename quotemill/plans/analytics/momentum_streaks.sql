-- with: daily_returns
SELECT asset_id, min(price_date) AS start_date, max(price_date) AS end_date, if(way > 0, 'up', 'down') AS direction,
       count(*) AS days, product(1 + return_1d) - 1 AS total_return
FROM (
    SELECT *, sign(return_1d) AS way,
           row_number() OVER (PARTITION BY asset_id ORDER BY price_date)
               - row_number() OVER (PARTITION BY asset_id, way ORDER BY price_date) AS run
    FROM daily_returns
)
WHERE way <> 0
GROUP BY asset_id, way, run HAVING count(*) >= 3
