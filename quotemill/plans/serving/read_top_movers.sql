-- with: json_records, current_writes
SELECT write_id, position, split_part(channel, ':', 3) AS scope, is_current,
       record ->> 'asset_type' AS asset_type, record ->> 'symbol' AS symbol, record ->> 'name' AS name,
       number['return_1d'] AS return_1d, number['volume_usd'] AS volume_usd,
       CASE WHEN scope = 'all' THEN if(asset_type = 'crypto', return_1d, -return_1d) END AS signed_return
FROM json_records JOIN current_writes ON write_id = id
WHERE origin = 'cache' AND channel IN ('asset:top_movers:crypto', 'asset:top_movers:stock', 'asset:top_movers:all')
