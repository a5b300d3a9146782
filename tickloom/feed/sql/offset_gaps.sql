SELECT
    msg_partition,
    lag(msg_offset) OVER offsets + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER offsets - 1 AS missing_count,
    lag(broker_ts) OVER offsets AS before_ts,
    broker_ts AS after_ts
FROM (SELECT DISTINCT msg_partition, msg_offset, broker_ts FROM tick_messages)
WINDOW offsets AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
