WITH present AS (
    SELECT DISTINCT symbol, date_trunc('minute', event_time) AS minute
    FROM stock_metrics
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL
),
gaps AS (
    SELECT
        symbol,
        minute + INTERVAL 1 MINUTE AS gap_start,
        lead(minute) OVER (PARTITION BY symbol, minute::DATE ORDER BY minute) AS gap_end
    FROM present
)
SELECT
    symbol,
    gap_start,
    gap_end,
    count(*) AS missing_minutes,
    count(*) FILTER (hole NOT IN (SELECT minute FROM present)) AS feed_down_minutes
FROM (SELECT *, unnest(range(gap_start, gap_end, INTERVAL 1 MINUTE)) AS hole FROM gaps)
GROUP BY symbol, gap_start, gap_end
