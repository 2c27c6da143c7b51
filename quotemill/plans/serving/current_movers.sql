WITH latest AS (
    SELECT * FROM intraday_price_fact JOIN asset_dim USING (asset_id)
    QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY asset_id)
)
SELECT scope,
       (row_number() OVER (PARTITION BY scope ORDER BY abs(return_24h) DESC, asset_type, symbol))::INT AS position,
       asset_type, symbol, name, return_24h AS return_1d, volume_usd
FROM (SELECT *, unnest([asset_type, 'all']) AS scope FROM latest WHERE NOT isnan(return_24h))
QUALIFY position <= if(scope = 'all', 20, 10)
