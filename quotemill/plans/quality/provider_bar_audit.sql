SELECT symbol, (bar_ts AT TIME ZONE 'UTC')::DATE AS price_date, count(DISTINCT bar_ts) AS bars,
       bars - count(DISTINCT bar_ts) FILTER (complete) AS incomplete,
       count(DISTINCT bar_ts) FILTER (versions > 1) AS repeated,
       count(DISTINCT bar_ts) FILTER (bar_ts <> time_bucket(INTERVAL 5 MINUTE, bar_ts)) AS off_grid,
       count(DISTINCT bar_ts) FILTER (complete AND NOT in_range) AS contradictory
FROM (
    SELECT *, count(*) OVER (PARTITION BY symbol, bar_ts) AS versions,
           isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume) AS complete,
           open BETWEEN low AND high AND close BETWEEN low AND high AS in_range
    FROM provider_bars
)
GROUP BY symbol, price_date
