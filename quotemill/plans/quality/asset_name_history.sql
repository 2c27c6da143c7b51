-- with: staged_snapshots
WITH names AS (
    SELECT asset_type, symbol, ingestion_time AS valid_from, max(name) AS name
    FROM staged_snapshots WHERE name IS NOT NULL AND ingestion_time IS NOT NULL
    GROUP BY ALL
), renames AS (
    SELECT * FROM names
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY asset_type, symbol ORDER BY valid_from)
)
SELECT asset_type, symbol, (row_number() OVER history)::INT AS version, name, valid_from,
       lead(valid_from) OVER history AS valid_to
FROM renames
WINDOW history AS (PARTITION BY asset_type, symbol ORDER BY valid_from)
