-- with: daily_returns
WITH companies AS (
    SELECT DISTINCT ON (symbol) symbol, marketcap,
           coalesce(sector, 'Unknown') AS own_sector, coalesce(industry, 'Unknown') AS own_industry
    FROM stock_universe_raw WHERE isfinite(marketcap) AND marketcap > 0
    ORDER BY marketcap DESC, own_sector DESC, own_industry DESC
)
SELECT price_date, level, if(level = 'market', 'All', own_sector) AS sector,
       if(level = 'industry', own_industry, 'All') AS industry, count(*) AS stocks,
       count(*) FILTER (return_1d > 0) AS rising, sum(marketcap) AS marketcap,
       sum(marketcap * return_1d) / sum(marketcap) AS weighted_return
FROM (SELECT *, unnest(['industry', 'sector', 'market']) AS level FROM companies)
JOIN daily_returns USING (symbol)
WHERE asset_type = 'stock'
GROUP BY ALL
