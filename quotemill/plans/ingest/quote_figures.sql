-- Each quote's dollar volume and return, from the fields that are decimal text.
SELECT quote_id, symbol, fetched_at, market_price * market_volume AS volume_usd, market_change_pct / 100 AS return_24h
FROM (
    SELECT quote_id, symbol, fetched_at,
           TRY_CAST(regexp_extract(COLUMNS('^market_.*'), '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE)
    FROM provider_quotes
)
