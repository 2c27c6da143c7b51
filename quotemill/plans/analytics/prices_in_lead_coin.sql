WITH usable AS (
    SELECT *, asset_id IN (
        SELECT asset_id FROM intraday_price_fact JOIN asset_dim USING (asset_id) WHERE asset_type = 'crypto'
        GROUP BY asset_id ORDER BY count(*) DESC, asset_id LIMIT 1
    ) AS is_lead
    FROM intraday_price_fact WHERE isfinite(close_price) AND close_price > 0
)
SELECT other.asset_id, other.snapshot_ts,
       if(coin.snapshot_ts >= other.snapshot_ts - INTERVAL 24 HOUR, coin.snapshot_ts, NULL) AS lead_ts,
       if(lead_ts IS NULL, NULL, other.close_price / coin.close_price) AS price_in_lead
FROM (FROM usable WHERE NOT is_lead) other
ASOF LEFT JOIN (FROM usable WHERE is_lead) coin ON other.snapshot_ts >= coin.snapshot_ts
