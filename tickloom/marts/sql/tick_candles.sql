-- uses: priced_ticks
SELECT
    symbol,
    interval_minutes,
    time_bucket(to_minutes(interval_minutes), event_time) AS candle_start,
    first(price ORDER BY event_time, msg_partition, msg_offset) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY event_time, msg_partition, msg_offset) AS close_price,
    count(DISTINCT (msg_partition, msg_offset)) AS ticks
FROM (SELECT *, unnest([1, 5, 60]) AS interval_minutes FROM priced_ticks)
GROUP BY ALL
