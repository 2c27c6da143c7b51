-- with: bar_records
WITH verdicts AS (
    SELECT id AS payload_id,
           CASE WHEN channel NOT IN ('crypto', 'stock') THEN 'unknown_source' WHEN NOT well_formed THEN 'broken' END
               AS reason
    FROM json_payloads WHERE origin = 'feed'
    UNION ALL
    SELECT id,
           CASE
               WHEN channel = 'crypto' AND (record ->> 'id') IS NULL THEN 'missing_id'
               WHEN symbol IS NULL THEN 'missing_symbol'
               WHEN channel = 'stock' AND (record ->> 'datetime') IS NULL THEN 'missing_datetime'
               WHEN channel = 'stock' AND datetime IS NULL THEN 'invalid_datetime'
           END
    FROM json_records JOIN (SELECT *, payload_id AS id FROM bar_records) USING (origin, channel, id, position)
    WHERE origin = 'feed' AND channel IN ('crypto', 'stock')
)
SELECT source, (received_at AT TIME ZONE 'UTC')::DATE AS ingest_date, reason, count(*) AS cases,
       min(payload_id) AS first_payload_id
FROM verdicts JOIN raw_payloads USING (payload_id)
WHERE reason IS NOT NULL
GROUP BY ALL
