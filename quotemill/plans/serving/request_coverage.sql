-- with: named_assets
SELECT request_id, request.range_from, request.range_to,
       CASE
           WHEN request.route = 'comparison' AND len(entries) = 0 THEN 'invalid'
           WHEN request.route = 'prices' AND (coalesce(asset_type, '') NOT IN ('crypto', 'stock') OR symbol IS NULL)
               THEN 'invalid'
           WHEN found.assets IS NULL THEN 'unknown_symbol'
           WHEN found.points = 0 THEN 'empty_range'
           ELSE 'found'
       END AS outcome,
       coalesce(found.assets, 0) AS assets, coalesce(found.points, 0) AS points
FROM parsed_requests request
LEFT JOIN (
    SELECT request_id, count(DISTINCT named.asset_id) AS assets, count(snapshot_ts) AS points
    FROM named_assets named
    LEFT JOIN intraday_price_fact fact ON fact.asset_id = named.asset_id AND snapshot_ts BETWEEN range_from AND range_to
    GROUP BY request_id
) found USING (request_id)
