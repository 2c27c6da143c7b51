-- with: usable_closes
WITH troughs AS (
    SELECT DISTINCT ON (asset_id) asset_id, price_date AS trough, peak, 1 - close_price / peak AS max_drawdown
    FROM (SELECT *, max(close_price) OVER (PARTITION BY asset_id ORDER BY price_date) AS peak FROM usable_closes)
    ORDER BY max_drawdown DESC, price_date
)
SELECT asset_id, max_drawdown,
       min(price_date) FILTER (max_drawdown > 0 AND close_price = peak) AS peak_date,
       min(trough) FILTER (max_drawdown > 0) AS trough_date,
       min(price_date) FILTER (max_drawdown > 0 AND close_price >= peak AND price_date > trough) AS recovery_date
FROM troughs JOIN usable_closes USING (asset_id)
GROUP BY asset_id, max_drawdown
