-- By brute force, the correlation of every two assets of a class that have one, in both directions.
-- with: daily_returns
SELECT a.asset_id, b.asset_id AS peer_id, corr(a.return_1d, b.return_1d) AS correlation
FROM daily_returns a JOIN daily_returns b USING (asset_type, price_date)
WHERE a.asset_id <> b.asset_id
GROUP BY a.asset_id, b.asset_id
HAVING count(*) >= 30 AND min(a.return_1d) < max(a.return_1d) AND min(b.return_1d) < max(b.return_1d)
