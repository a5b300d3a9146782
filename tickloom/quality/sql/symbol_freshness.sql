WITH stored AS (
    SELECT symbol, count(*) AS metric_rows, max(processed_at) AS last_processed
    FROM stock_metrics
    WHERE symbol IS NOT NULL
    GROUP BY symbol
)
SELECT
    symbol,
    coalesce(listed, false) AS listed,
    coalesce(metric_rows, 0) AS metric_rows,
    last_processed,
    (epoch_us(TIMESTAMP '2026-02-14 01:00:00') - epoch_us(last_processed)) / 3.6e9 AS age_hours,
    CASE WHEN age_hours < 2 THEN 'fresh' WHEN age_hours >= 2 THEN 'stale' ELSE 'missing' END
        AS status
FROM stored FULL JOIN (SELECT DISTINCT symbol, true AS listed FROM symbol_list) USING (symbol)
