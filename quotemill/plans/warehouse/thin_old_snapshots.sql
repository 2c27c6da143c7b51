SELECT * FROM intraday_price_fact
QUALIFY snapshot_ts >= TIMESTAMPTZ '2024-02-12 00:00:00+00'
     OR snapshot_ts = max(snapshot_ts) OVER (PARTITION BY asset_id, (snapshot_ts AT TIME ZONE 'UTC')::DATE)
