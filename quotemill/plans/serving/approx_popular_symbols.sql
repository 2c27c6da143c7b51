-- with: parsed_requests
SELECT symbol, count(*) AS mentions, (sum(count(*)) OVER ())::BIGINT AS total_mentions
FROM (SELECT unnest(entries) AS symbol FROM parsed_requests)
GROUP BY symbol
QUALIFY mentions >= 0.0015 * total_mentions
