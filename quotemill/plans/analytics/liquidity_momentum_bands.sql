-- with: daily_returns
SELECT asset_type, price_date, band, count(*) AS assets, min(volume_usd) AS min_volume_usd,
       max(volume_usd) AS max_volume_usd, avg(abs(return_1d)) AS mean_abs_return,
       count(*) FILTER (return_1d > 0) AS rising
FROM (
    SELECT *, ceil(10 * row_number() OVER (market ORDER BY volume_usd, asset_id) / count(*) OVER market)::INT AS band
    FROM daily_returns
    WHERE isfinite(volume_usd) AND volume_usd > 0
    WINDOW market AS (PARTITION BY asset_type, price_date)
)
GROUP BY ALL
