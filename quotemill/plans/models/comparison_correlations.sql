-- with: named_assets, daily_returns
WITH pairs AS (
    SELECT a.asset_id AS asset_id_a, b.asset_id AS asset_id_b, count(*) AS requests
    FROM named_assets a JOIN named_assets b USING (request_id)
    WHERE a.asset_id < b.asset_id
    GROUP BY ALL
), shared AS (
    SELECT asset_id_a, asset_id_b, a.return_1d AS x, b.return_1d AS y
    FROM pairs
    JOIN daily_returns a ON a.asset_id = asset_id_a
    JOIN daily_returns b ON b.asset_id = asset_id_b AND b.price_date = a.price_date
)
SELECT asset_id_a, asset_id_b, requests, count(x) AS common_days,
       CASE WHEN count(x) >= 10 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs LEFT JOIN shared USING (asset_id_a, asset_id_b)
GROUP BY ALL
