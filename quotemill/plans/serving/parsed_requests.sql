-- Chart requests with their range filled in and the symbols they mention cleaned up.
SELECT *, coalesce(date_to, requested_at) AS range_to, coalesce(date_from, range_to - INTERVAL 168 HOUR) AS range_from,
       list_distinct([
           nullif(upper(regexp_replace(entry, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), '')
           FOR entry IN if(route = 'prices', [symbol], string_split(coalesce(symbols, ''), ','))
       ]) AS entries
FROM api_requests WHERE route IN ('prices', 'comparison')
