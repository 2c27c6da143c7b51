-- with: json_payloads
SELECT cache_key, id AS write_id,
       'Error loading ' || subject || ' from cache. Please wait a few minutes and refresh the dashboard.' AS message
FROM (
    VALUES ('asset:latest_batch:crypto', 'crypto data'), ('asset:latest_batch:stock', 'stocks data'),
           ('asset:top_movers:crypto', 'crypto top movers'), ('asset:top_movers:stock', 'stock top movers'),
           ('asset:top_movers:all', 'all top movers')
) expected (cache_key, subject)
LEFT JOIN json_payloads ON origin = 'cache' AND channel = cache_key
WHERE well_formed IS NOT TRUE
