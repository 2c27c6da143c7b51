-- One row per chart request and asset that it names.
-- with: parsed_requests
SELECT request_id, route, range_from, range_to, asset_dim.*
FROM parsed_requests JOIN asset_dim USING (asset_type, symbol) WHERE route = 'prices'
UNION ALL
SELECT request_id, route, range_from, range_to, asset_dim.*
FROM parsed_requests JOIN asset_dim ON list_contains(entries, asset_dim.symbol) WHERE route = 'comparison'
