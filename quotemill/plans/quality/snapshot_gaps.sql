-- with: daily_close
WITH seen AS (
    SELECT asset_id, asset_type, price_date FROM daily_close JOIN asset_dim USING (asset_id)
), days AS (
    SELECT asset_id, price_date, seen.asset_id IS NULL AS missing,
           count(seen.asset_id) OVER (PARTITION BY asset_id ORDER BY price_date) AS days_seen,
           price_date = max(price_date) OVER (PARTITION BY asset_type) AS is_last
    FROM asset_dim
    JOIN (SELECT DISTINCT asset_type, price_date FROM seen) USING (asset_type)
    LEFT JOIN seen USING (asset_id, asset_type, price_date)
)
SELECT asset_id, min(price_date) AS gap_start, max(price_date) AS gap_end, count(*) AS missing_days,
       bool_or(is_last) AS ongoing
FROM days WHERE missing AND days_seen > 0 GROUP BY asset_id, days_seen
