-- with: named_assets
WITH history AS (
    SELECT *, max(snapshot_ts) OVER request AS last_ts,
           asset_type = 'stock'
               AND NOT bool_or(snapshot_ts BETWEEN range_from AND range_to) OVER request AS used_fallback
    FROM named_assets JOIN intraday_price_fact USING (asset_id)
    WHERE route = 'prices'
    WINDOW request AS (PARTITION BY request_id)
)
SELECT request_id, asset_type, symbol, name, used_fallback, snapshot_ts, close_price, volume, volume_usd
FROM history
WHERE if(
    used_fallback,
    epoch_us(last_ts) - epoch_us(snapshot_ts) <= epoch_us(range_to) - epoch_us(range_from),
    snapshot_ts BETWEEN range_from AND range_to
)
