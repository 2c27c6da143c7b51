-- with: daily_returns
SELECT asset_id, count(*) AS days,
       CASE WHEN min(market) < max(market) THEN regr_slope(return_1d, market) END AS beta,
       CASE WHEN min(market) < max(market) THEN regr_intercept(return_1d, market) END AS alpha,
       CASE WHEN min(market) < max(market) AND min(return_1d) < max(return_1d)
            THEN corr(return_1d, market) END AS correlation
FROM (SELECT *, avg(return_1d) OVER (PARTITION BY asset_type, price_date) AS market FROM daily_returns)
GROUP BY asset_id HAVING count(*) >= 20
