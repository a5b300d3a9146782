-- uses: decode_ticks
WITH instants AS (
    SELECT
        symbol,
        event_time,
        count(*) AS ticks,
        event_time - INTERVAL 120 SECOND
            > lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) AS after_silence
    FROM decode_ticks
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL
    GROUP BY symbol, event_time
)
SELECT
    symbol,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    sum(ticks)::BIGINT AS ticks
FROM (
    SELECT
        *,
        count(*) FILTER (after_silence) OVER (PARTITION BY symbol ORDER BY event_time) AS silences
    FROM instants
)
GROUP BY symbol, silences
