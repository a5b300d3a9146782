WITH cells AS (
    SELECT
        processed_at::DATE AS processed_day,
        unnest(['price', 'previous_close', 'change_pct', 'volume', 'market_cap']) AS column_name,
        unnest([price, previous_close, change_pct, volume, market_cap]) AS cell
    FROM stock_metrics
)
SELECT
    processed_day,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (NOT isfinite(cell)) AS non_finite_count,
    count(DISTINCT cell) FILTER (isfinite(cell)) AS distinct_count,
    min(cell) FILTER (isfinite(cell)) AS min_value,
    median(cell) FILTER (isfinite(cell)) AS median_value,
    max(cell) FILTER (isfinite(cell)) AS max_value
FROM cells
GROUP BY ALL
