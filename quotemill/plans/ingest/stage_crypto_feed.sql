-- with: ticker_records
SELECT * EXCLUDE (origin, channel) FROM ticker_records
WHERE origin = 'feed' AND channel = 'crypto' AND id IS NOT NULL AND symbol IS NOT NULL
