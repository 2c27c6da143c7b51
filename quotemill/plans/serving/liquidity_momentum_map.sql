-- with: read_top_movers
SELECT write_id, position, scope, symbol, return_1d, volume_usd FROM read_top_movers WHERE scope <> 'all'
