-- with: read_top_movers
SELECT write_id, (row_number() OVER board)::INT AS board_position, scope, symbol, return_1d
FROM read_top_movers
WINDOW board AS (PARTITION BY write_id ORDER BY return_1d DESC NULLS LAST, asset_type NULLS LAST, symbol NULLS LAST)
