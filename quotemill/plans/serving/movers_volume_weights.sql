-- with: read_top_movers
SELECT *, 100 * volume_usd / nullif(sum(volume_usd) OVER (PARTITION BY write_id), 0) AS percent
FROM (
    SELECT write_id, symbol, scope, sum(volume_usd) AS volume_usd
    FROM read_top_movers WHERE scope <> 'all' AND symbol IS NOT NULL
    GROUP BY ALL
)
