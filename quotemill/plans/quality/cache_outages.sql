-- with: cache_error_messages
WITH writes AS (
    SELECT *, count(*) FILTER (message IS NULL) OVER history AS good_so_far,
           lead(written_at) OVER history AS replaced_at
    FROM cache_writes LEFT JOIN cache_error_messages USING (cache_key, write_id)
    WINDOW history AS (PARTITION BY cache_key ORDER BY written_at, write_id)
)
SELECT cache_key, min(written_at) AS outage_start, last(replaced_at ORDER BY written_at, write_id) AS outage_end,
       count(*) AS broken_writes
FROM writes WHERE message IS NOT NULL
GROUP BY cache_key, good_so_far
