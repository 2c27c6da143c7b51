-- with: usable_closes
WITH latest AS (
    SELECT asset_id, max(price_date) AS last_date, arg_max(close_price, price_date) AS last_close
    FROM usable_closes GROUP BY asset_id
), changes AS (
    SELECT asset_id, asset_type, last_date, last_close,
           last_close / arg_max(close_price, price_date) FILTER (price_date <= last_date - 7) - 1 AS change_7d,
           last_close / arg_max(close_price, price_date) FILTER (price_date <= last_date - 30) - 1 AS change_30d,
           last_close / arg_min(close_price, price_date) - 1 AS change_all
    FROM usable_closes JOIN latest USING (asset_id) JOIN asset_dim USING (asset_id)
    GROUP BY asset_id, asset_type, last_date, last_close
)
SELECT *, if(change_30d IS NULL, NULL, rank() OVER league) AS rank_30d
FROM changes
WINDOW league AS (PARTITION BY asset_type ORDER BY change_30d DESC NULLS LAST)
