-- uses: priced_ticks
SELECT
    symbol,
    date_trunc('minute', event_time) - to_minutes(back) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    avg(price) AS avg_price,
    max(price) AS high_price,
    min(price) AS low_price,
    count(*) AS ticks
FROM (SELECT *, unnest(range(5)) AS back FROM priced_ticks)
GROUP BY symbol, window_start
