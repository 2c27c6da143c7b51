-- The days with a finite return, with their asset.
-- with: daily_close
SELECT * FROM daily_close JOIN asset_dim USING (asset_id) WHERE isfinite(return_1d)
