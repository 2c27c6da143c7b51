-- with: staged_snapshots, named_snapshots
WITH instants AS (
    SELECT asset_type, symbol, snapshot_ts,
           count(staged.symbol) > 0 AS is_staged, count(stored.symbol) > 0 AS is_stored,
           bool_or(staged.close_price IS NOT DISTINCT FROM stored.close_price) AS same_price
    FROM staged_snapshots staged FULL JOIN named_snapshots stored USING (asset_type, symbol, snapshot_ts)
    WHERE snapshot_ts IS NOT NULL
    GROUP BY ALL
)
SELECT asset_type, symbol, (snapshot_ts AT TIME ZONE 'UTC')::DATE AS price_date,
       count(*) FILTER (NOT is_stored) AS staged_only, count(*) FILTER (NOT is_staged) AS stored_only,
       count(*) FILTER (is_staged AND is_stored AND same_price) AS agreeing,
       count(*) FILTER (is_staged AND is_stored AND NOT same_price) AS differing
FROM instants GROUP BY ALL HAVING bool_or(is_staged)
