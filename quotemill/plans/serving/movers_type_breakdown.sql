-- with: read_top_movers
SELECT write_id, asset_type, written_at, count(*) AS mover_count
FROM read_top_movers JOIN cache_writes USING (write_id)
WHERE scope = 'all' AND asset_type IS NOT NULL
GROUP BY ALL
