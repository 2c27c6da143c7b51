-- The days with a finite, positive close.
-- with: daily_close
SELECT asset_id, price_date, close_price FROM daily_close WHERE isfinite(close_price) AND close_price > 0
