-- JSON records read as stock bars. Only the cache may give a bar's time as epoch milliseconds.
-- with: json_records
SELECT origin, channel, id AS payload_id, position, arrived_at AS ingestion_time,
       record ->> 'symbol' AS symbol, record ->> 'name' AS name,
       CASE
           WHEN regexp_full_match(record ->> 'datetime', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
               THEN TRY_CAST(record ->> 'datetime' AS TIMESTAMPTZ)
           WHEN origin = 'cache' AND json_type(record, 'datetime') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               THEN make_timestamptz(TRY_CAST(round(number['datetime'] * 1000) AS BIGINT))
       END AS datetime,
       number['open'] AS open, number['high'] AS high, number['low'] AS low, number['close'] AS close,
       TRY_CAST(trunc(number['volume']) AS BIGINT) AS volume,
       number['volume_usd'] AS volume_usd, number['return_24h'] AS return_24h
FROM json_records
