SELECT
    * EXCLUDE (id, processed_at)
    REPLACE (replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS event_time)
FROM stock_metrics
WHERE processed_at >= TIMESTAMPTZ '2026-02-13 01:00:00Z'
