SELECT *, coalesce(close_ts < TIMESTAMPTZ '2024-03-12 18:00:00+00', true) AS stale
FROM (
    SELECT asset_id, asset_type, symbol, max(snapshot_ts) AS last_ts,
           max(snapshot_ts) FILTER (close_price IS NOT NULL) AS close_ts,
           arg_max(close_price, snapshot_ts) AS close_price,
           arg_max(volume_usd, snapshot_ts) AS volume_usd, arg_max(return_24h, snapshot_ts) AS return_24h
    FROM asset_dim LEFT JOIN intraday_price_fact USING (asset_id)
    GROUP BY ALL
)
