-- with: daily_close
SELECT asset_id, price_date, volume_usd, median(volume_usd) OVER earlier AS usual_usd, volume_usd / usual_usd AS ratio,
       return_1d
FROM daily_close
WHERE isfinite(volume_usd) AND volume_usd > 0
WINDOW earlier AS (PARTITION BY asset_id ORDER BY price_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier >= 10 AND volume_usd > 3 * usual_usd
