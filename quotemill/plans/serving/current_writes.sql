-- Whether each cache write is the latest of its key.
SELECT write_id, row_number() OVER (PARTITION BY cache_key ORDER BY written_at DESC, write_id DESC) = 1 AS is_current
FROM cache_writes
