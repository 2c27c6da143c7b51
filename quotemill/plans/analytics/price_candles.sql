SELECT asset_id, grain, date_trunc(grain, snapshot_ts AT TIME ZONE 'UTC')::DATE AS period_start,
       arg_min(close_price, snapshot_ts) AS open, max(close_price) AS high, min(close_price) AS low,
       arg_max(close_price, snapshot_ts) AS close, count(*) AS snapshots
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM intraday_price_fact)
WHERE isfinite(close_price) AND close_price > 0
GROUP BY ALL
