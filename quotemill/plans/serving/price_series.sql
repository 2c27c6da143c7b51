-- with: price_points
SELECT request_id, asset_type, symbol, name, used_fallback,
       list(struct_pack(snapshot_ts, close_price, volume, volume_usd) ORDER BY snapshot_ts) AS points
FROM price_points GROUP BY ALL
