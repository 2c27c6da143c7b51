SELECT asset_id, snapshot_ts, to_timestamp(floor(epoch(snapshot_ts) / 21600) * 21600) AS bucket_start, close_price
FROM intraday_price_fact
WHERE isfinite(close_price)
WINDOW bucket AS (PARTITION BY asset_id, bucket_start)
QUALIFY 1 IN (
    row_number() OVER (bucket ORDER BY snapshot_ts),
    row_number() OVER (bucket ORDER BY snapshot_ts DESC),
    row_number() OVER (bucket ORDER BY close_price, snapshot_ts),
    row_number() OVER (bucket ORDER BY close_price DESC, snapshot_ts)
)
