-- with: daily_close
SELECT *, (sum(rising - falling) OVER (PARTITION BY asset_type ORDER BY price_date))::BIGINT AS advance_decline
FROM (
    SELECT asset_type, price_date, count(*) FILTER (change > 0) AS rising, count(*) FILTER (change < 0) AS falling,
           count(*) FILTER (change = 0) AS unchanged, count(*) - count(change) AS unknown,
           median(change) AS median_return
    FROM (SELECT *, if(isfinite(return_1d), return_1d, NULL) AS change FROM daily_close JOIN asset_dim USING (asset_id))
    GROUP BY ALL
)
