-- with: read_top_movers
SELECT id AS write_id, arrived_at AS written_at,
       nullif(count(*) FILTER (asset_type = 'crypto' AND return_1d > 0), 0) AS crypto,
       nullif(count(*) FILTER (asset_type = 'stock' AND return_1d > 0), 0) AS stock
FROM json_payloads LEFT JOIN read_top_movers ON read_top_movers.write_id = id
WHERE origin = 'cache' AND channel = 'asset:top_movers:all' AND well_formed
GROUP BY id, arrived_at
