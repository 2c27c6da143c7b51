-- with: bar_records
SELECT * EXCLUDE (origin, channel)
         RENAME (open AS open_price, high AS high_price, low AS low_price, close AS close_price)
FROM bar_records
WHERE origin = 'feed' AND channel = 'stock' AND symbol IS NOT NULL AND datetime IS NOT NULL
