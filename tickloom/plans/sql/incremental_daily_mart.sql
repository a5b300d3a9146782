-- uses: staged_metrics, refresh_daily_mart
WITH earlier AS (
    SELECT symbol, date_trunc('day', event_time) AS trade_date, count(*) AS event_count
    FROM staged_metrics
    WHERE processed_at < TIMESTAMPTZ '2026-02-12 14:31:30Z'
    GROUP BY ALL
)
SELECT
    mart.*,
    CASE
        WHEN earlier.event_count IS NULL THEN 'inserted'
        WHEN earlier.event_count = mart.event_count THEN 'unchanged'
        ELSE 'updated'
    END AS merge_action
FROM refresh_daily_mart AS mart
LEFT JOIN earlier
    ON mart.symbol = earlier.symbol AND mart.trade_date IS NOT DISTINCT FROM earlier.trade_date
