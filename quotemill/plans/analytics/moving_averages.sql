-- with: usable_closes
WITH averages AS (
    SELECT *,
           if(count(*) OVER history < 5, NULL, avg(close_price) OVER (history ROWS 4 PRECEDING)) AS average_5,
           if(count(*) OVER history < 20, NULL, avg(close_price) OVER (history ROWS 19 PRECEDING)) AS average_20,
           CASE
               WHEN average_5 > 1.001 * average_20 THEN 'up'
               WHEN average_5 < 0.999 * average_20 THEN 'down'
               WHEN average_20 IS NOT NULL THEN 'flat'
           END AS trend
    FROM usable_closes
    WINDOW history AS (PARTITION BY asset_id ORDER BY price_date)
)
SELECT *, coalesce(trend <> lag(trend) OVER (PARTITION BY asset_id ORDER BY price_date), false) AS turned FROM averages
