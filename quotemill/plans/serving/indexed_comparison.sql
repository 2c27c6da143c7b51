-- with: named_assets
SELECT request_id, asset_type, symbol, snapshot_ts, name, close_price / first(close_price) OVER series * 100 AS value
FROM named_assets JOIN intraday_price_fact USING (asset_id)
WHERE route = 'comparison' AND close_price IS NOT NULL AND snapshot_ts BETWEEN range_from AND range_to
WINDOW series AS (PARTITION BY request_id, asset_id ORDER BY snapshot_ts)
QUALIFY first(close_price) OVER series <> 0
