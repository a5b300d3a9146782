-- uses: decode_ticks
WITH alerts AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM decode_ticks)
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND source = 'live'
        AND isfinite(change_pct) AND (abs(change_pct) >= 2 OR abs(change_pct) < 1)
    QUALIFY abs(change_pct) >= 2 AND lag(abs(change_pct), 1, 0) OVER (
        PARTITION BY symbol ORDER BY event_time, msg_partition, msg_offset
    ) < 1
)
SELECT
    symbol,
    row_number() OVER (PARTITION BY symbol ORDER BY event_time, msg_partition, msg_offset)
        AS alert_no,
    event_time,
    price,
    change_pct
FROM alerts
