-- with: stage_crypto_feed, stage_stock_feed
WITH staged_rows AS (SELECT payload_id FROM stage_crypto_feed UNION ALL SELECT payload_id FROM stage_stock_feed)
SELECT id AS payload_id, channel AS source,
       CASE WHEN channel NOT IN ('crypto', 'stock') THEN 'unknown_source'
            WHEN well_formed THEN 'ok' ELSE 'broken' END AS status,
       coalesce(records, 0) AS staged, if(status = 'ok', TRY(json_array_length(body))::BIGINT - staged, 0) AS rejected
FROM json_payloads LEFT JOIN (SELECT payload_id AS id, count(*) AS records FROM staged_rows GROUP BY ALL) USING (id)
WHERE origin = 'feed'
