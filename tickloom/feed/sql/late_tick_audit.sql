-- uses: decode_ticks
WITH arrivals AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, broker_ts) AS slot
    FROM decode_ticks
    WHERE event_time IS NOT NULL
),
marked AS (
    SELECT
        *,
        date_trunc('minute', event_time) AS minute,
        max(event_time) OVER (
            ORDER BY epoch(slot) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS mark
    FROM arrivals
),
outcomes AS (
    SELECT *, epoch(minute) + 60 <= epoch(mark) - delay_seconds AS dropped
    FROM (SELECT *, unnest([0, 30, 60, 300, 3600]) AS delay_seconds FROM marked)
)
SELECT
    broker_ts::DATE AS arrival_day,
    delay_seconds,
    count(*) AS ticks,
    count(*) FILTER (dropped) AS dropped_ticks,
    count(DISTINCT (symbol, minute)) FILTER (dropped) AS bars_affected
FROM outcomes
GROUP BY ALL
