-- JSON records read as coin tickers.
-- with: json_records
SELECT origin, channel, id AS payload_id, position, arrived_at AS ingestion_time,
       record ->> 'id' AS id, record ->> 'symbol' AS symbol, record ->> 'name' AS name,
       CASE WHEN number['rank'] = trunc(number['rank']) THEN TRY_CAST(number['rank'] AS INT) END AS rank,
       number['price_usd'] AS price_usd, number['volume_24h_usd'] AS volume_24h_usd,
       number['market_cap_usd'] AS market_cap_usd, number['percent_change_24h'] AS percent_change_24h
FROM json_records
