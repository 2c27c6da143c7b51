SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY asset_type, symbol) AS position, asset_type, symbol, name
FROM (SELECT *, unnest([asset_type, 'all']) AS scope FROM asset_dim)
