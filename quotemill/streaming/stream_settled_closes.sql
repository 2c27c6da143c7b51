-- The days that have settled once the stream has caught up with staging.
-- with: stream_daily_close
SELECT * FROM stream_daily_close WHERE price_date <= (SELECT max(price_date) - 2 FROM stream_daily_close)
