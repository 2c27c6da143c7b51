-- Feed and cache payloads, each marked by whether it is a JSON array that holds only objects.
SELECT *, coalesce(TRY(json_type(body) = 'ARRAY' AND ['OBJECT'] @> json_type(body, '$[*]')), false) AS well_formed
FROM (
    SELECT 'feed' AS origin, payload_id AS id, source AS channel, received_at AS arrived_at, body FROM raw_payloads
    UNION ALL
    SELECT 'cache', write_id, cache_key, written_at, payload FROM cache_writes
)
