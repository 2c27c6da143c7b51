SELECT payload_id, source, (received_at AT TIME ZONE 'UTC')::DATE AS ingest_date, received_at,
       strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM raw_payloads
