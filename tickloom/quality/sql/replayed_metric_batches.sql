WITH copies AS (
    SELECT
        (symbol, price, previous_close, change_pct, volume, market_cap, event_time, source)
            AS content,
        processed_at,
        count(*) AS copies,
        (sum(count(*)) OVER (PARTITION BY processed_at))::BIGINT AS row_count
    FROM stock_metrics
    GROUP BY content, processed_at
),
traced AS (
    SELECT
        processed_at,
        lag(processed_at) OVER history AS first_written_at,
        row_count,
        greatest(row_count, lag(row_count) OVER history) AS larger,
        least(copies, lag(copies) OVER history) AS repeats
    FROM copies
    WINDOW history AS (PARTITION BY content ORDER BY processed_at)
)
SELECT
    processed_at,
    first_written_at,
    row_count,
    sum(repeats)::BIGINT AS repeated_rows,
    repeated_rows / larger AS repeated_share,
    (epoch_us(processed_at) - epoch_us(first_written_at)) / 1e6 AS gap_seconds,
    repeated_rows >= 3 AS is_certain
FROM traced
WHERE first_written_at IS NOT NULL
GROUP BY processed_at, first_written_at, row_count, larger
HAVING repeated_share >= 0.5
QUALIFY first_written_at = max(first_written_at) OVER (PARTITION BY processed_at)
