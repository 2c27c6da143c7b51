-- with: daily_close
SELECT asset_type, price_date, count(*) AS assets, sum(volume_usd) AS total_usd,
       sum(volume_usd / total) FILTER (place <= 10) AS top10_share, sum(pow(volume_usd / total, 2)) AS herfindahl,
       min(place) FILTER (5 * held >= 4 * total) AS assets_for_80
FROM (
    SELECT *, sum(volume_usd) OVER market AS total,
           row_number() OVER (market ORDER BY volume_usd DESC, asset_id) AS place,
           sum(volume_usd) OVER (market ORDER BY volume_usd DESC, asset_id) AS held
    FROM daily_close JOIN asset_dim USING (asset_id)
    WHERE isfinite(volume_usd) AND volume_usd > 0
    WINDOW market AS (PARTITION BY asset_type, price_date)
)
GROUP BY ALL
