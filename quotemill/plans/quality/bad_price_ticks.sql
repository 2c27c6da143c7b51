WITH neighbours AS (
    SELECT *, lag(usable IGNORE NULLS) OVER history AS previous_close,
           lead(usable IGNORE NULLS) OVER history AS next_close
    FROM (SELECT *, if(isfinite(close_price) AND close_price > 0, close_price, NULL) AS usable FROM intraday_price_fact)
    WINDOW history AS (PARTITION BY asset_id ORDER BY snapshot_ts)
)
SELECT asset_id, snapshot_ts,
       CASE
           WHEN close_price IS NULL OR NOT isfinite(close_price) THEN 'missing'
           WHEN close_price <= 0 THEN 'not_positive'
           WHEN close_price > 5 * previous_close AND close_price > 5 * next_close THEN 'spike'
           WHEN previous_close > 5 * close_price AND next_close > 5 * close_price THEN 'spike'
       END AS reason,
       close_price, previous_close, next_close
FROM neighbours WHERE reason IS NOT NULL
