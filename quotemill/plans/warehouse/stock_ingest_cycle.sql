-- with: stock_snapshot_extract, named_snapshots
SELECT symbol, (snapshot_ts AT TIME ZONE 'UTC')::DATE AS price_date, close_price, volume, volume_usd,
       return_24h AS return_1d
FROM (
    SELECT false AS extracted, * EXCLUDE asset_type FROM named_snapshots WHERE asset_type = 'stock'
    UNION ALL
    SELECT true, symbol, datetime::TIMESTAMPTZ, close, volume, volume_usd, return_24h FROM stock_snapshot_extract
)
QUALIFY row_number() OVER (PARTITION BY symbol, price_date ORDER BY snapshot_ts DESC, extracted DESC) = 1
