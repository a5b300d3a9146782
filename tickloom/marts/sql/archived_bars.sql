-- The usable lines of the bar archive.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS bar FROM bar_archive
)
SELECT
    object_key,
    line_no,
    written_at,
    bar ->> 'symbol' AS symbol,
    try_cast(bar ->> 'window_start' AS TIMESTAMPTZ) AS event_time,
    try_cast((bar -> 'avg_price')::VARCHAR AS DOUBLE) AS price,
    try_cast((bar -> 'avg_prev_close')::VARCHAR AS DOUBLE) AS previous_close,
    try_cast((bar -> 'avg_change_pct')::VARCHAR AS DOUBLE) AS change_pct,
    try_cast((bar -> 'total_volume')::VARCHAR AS DOUBLE) AS volume,
    try_cast((bar -> 'avg_market_cap')::VARCHAR AS DOUBLE) AS market_cap
FROM parsed
WHERE event_time IS NOT NULL
