-- Storing and reading back changes nothing.
-- with: daily_close
SELECT * FROM daily_close
