-- with: read_top_movers
WITH boards AS (
    SELECT *, row_number() OVER (
        PARTITION BY write_id ORDER BY return_1d DESC NULLS LAST, asset_type NULLS LAST, symbol NULLS LAST)::INT AS line
    FROM read_top_movers
), class_lists AS (
    SELECT * FROM read_top_movers WHERE scope <> 'all'
), types AS (
    SELECT write_id, scope, asset_type, count(*) AS movers, count(*) FILTER (return_1d > 0) AS rising,
           row_number() OVER (PARTITION BY write_id ORDER BY min(position))::INT AS line
    FROM read_top_movers WHERE scope = 'all' AND asset_type IS NOT NULL GROUP BY write_id, scope, asset_type
)
SELECT write_id, 'board' AS panel, line,
       CASE scope WHEN 'crypto' THEN 'Coin' WHEN 'stock' THEN 'Stock' ELSE 'Symbol' END AS heading,
       scope, symbol AS label, NULL::DOUBLE AS value
FROM boards
UNION ALL SELECT write_id, 'board', line, 'Return (24h)', scope, NULL, return_1d FROM boards
UNION ALL SELECT write_id, 'liquidity', position, 'Symbol', scope, symbol, NULL FROM class_lists
UNION ALL SELECT write_id, 'liquidity', position, 'Return(24h)', scope, NULL, return_1d FROM class_lists
UNION ALL SELECT write_id, 'liquidity', position, 'Volume', scope, NULL, volume_usd FROM class_lists
UNION ALL SELECT write_id, 'weights', 1, symbol, scope, NULL, sum(volume_usd) FROM class_lists
          WHERE symbol IS NOT NULL GROUP BY write_id, scope, symbol
UNION ALL SELECT write_id, 'breakdown', line, 'Type', scope, asset_type, NULL FROM types
UNION ALL SELECT write_id, 'breakdown', line, 'Count', scope, NULL, movers FROM types
UNION ALL SELECT write_id, 'bias', 1, asset_type, scope, NULL, rising FROM types WHERE rising > 0
