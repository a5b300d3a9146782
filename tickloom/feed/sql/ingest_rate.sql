WITH totals AS (
    SELECT
        date_trunc('minute', broker_ts) AS minute_start,
        count(DISTINCT (msg_partition, msg_offset)) AS events,
        (sum(events) OVER (ORDER BY minute_start))::BIGINT AS total_events,
        (epoch(minute_start) + 60 - epoch(min(minute_start) OVER ()))::BIGINT AS elapsed_seconds
    FROM tick_messages
    GROUP BY minute_start
)
SELECT *, round(total_events * 60 / elapsed_seconds)::BIGINT AS events_per_minute
FROM totals
