WITH results (check_name, value, at_most) AS (
    SELECT 'unique_ids', (count(*) - count(DISTINCT id))::DOUBLE, 0::DOUBLE FROM stock_metrics
    UNION ALL
    SELECT 'null_change_share', avg((change_pct IS NULL)::INT), 0.1 FROM stock_metrics
    UNION ALL
    SELECT 'processed_after_event', count(*), 0 FROM stock_metrics WHERE processed_at < event_time
    UNION ALL
    SELECT 'extreme_changes', count(*) FILTER (isnan(change_pct) OR abs(change_pct) > 50), 0
    FROM stock_metrics
    UNION ALL
    SELECT 'max_revisions', max(revisions), 7
    FROM (
        SELECT count(*) AS revisions
        FROM stock_metrics
        WHERE symbol IS NOT NULL AND event_time IS NOT NULL
        GROUP BY symbol, event_time
    )
)
SELECT check_name, value, if(value <= at_most, 'PASS', 'FAIL') AS status
FROM results
