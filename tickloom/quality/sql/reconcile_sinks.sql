-- uses: archived_bars
WITH archived AS (
    SELECT DISTINCT symbol, event_time, true AS in_archive
    FROM archived_bars
    WHERE symbol IS NOT NULL
),
stored AS (
    SELECT DISTINCT symbol, event_time, true AS in_table
    FROM stock_metrics
    WHERE symbol IS NOT NULL AND event_time::DATE IN (SELECT event_time::DATE FROM archived)
)
SELECT
    event_time::DATE AS trade_day,
    symbol,
    count(*) FILTER (in_archive AND in_table) AS in_both,
    count(*) FILTER (in_table IS NULL) AS archive_only,
    count(*) FILTER (in_archive IS NULL) AS table_only,
    archive_only = 0 AND table_only = 0 AS in_sync
FROM archived FULL JOIN stored USING (symbol, event_time)
GROUP BY trade_day, symbol
