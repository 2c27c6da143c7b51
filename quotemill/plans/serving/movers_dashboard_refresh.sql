-- with: current_movers
SELECT 'board' AS panel, scope, asset_type, symbol AS label, return_1d AS value,
       (row_number() OVER (PARTITION BY scope ORDER BY return_1d DESC, asset_type, symbol))::DOUBLE AS detail
FROM current_movers
UNION ALL
SELECT 'liquidity', scope, asset_type, symbol, return_1d, volume_usd FROM current_movers WHERE scope <> 'all'
UNION ALL
SELECT 'weights', scope, asset_type, symbol, volume_usd,
       100 * volume_usd / nullif(sum(volume_usd) OVER (PARTITION BY scope), 0)
FROM current_movers WHERE scope <> 'all'
UNION ALL
SELECT 'breakdown', scope, asset_type, asset_type, count(*), NULL
FROM current_movers WHERE scope = 'all' GROUP BY scope, asset_type
UNION ALL
SELECT 'bias', scope, asset_type, asset_type, count(*), NULL
FROM current_movers WHERE scope = 'all' AND return_1d > 0 GROUP BY scope, asset_type
