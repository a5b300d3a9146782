-- uses: refresh_daily_mart
WITH stored (dataset, partition_date, symbol, volume) AS (
    SELECT 'metrics', processed_at::DATE, symbol, volume FROM stock_metrics
    UNION ALL
    SELECT 'daily', trade_date::DATE, symbol, total_volume FROM refresh_daily_mart
)
SELECT
    dataset,
    partition_date,
    count(*) AS row_count,
    count(DISTINCT symbol) AS symbols,
    sum(volume)::BIGINT AS volume_sum
FROM stored
GROUP BY ALL
