SELECT asset_type, symbol, snapshot_ts, name, close_price / first(close_price) OVER series * 100 AS value
FROM asset_dim JOIN intraday_price_fact USING (asset_id)
WHERE close_price IS NOT NULL
  AND snapshot_ts BETWEEN TIMESTAMPTZ '2024-03-06 18:00:00+00' AND TIMESTAMPTZ '2024-03-13 18:00:00+00'
WINDOW series AS (PARTITION BY asset_id ORDER BY snapshot_ts)
QUALIFY first(close_price) OVER series <> 0
