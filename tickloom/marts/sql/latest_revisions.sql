SELECT *
FROM stock_metrics
QUALIFY row_number() OVER (PARTITION BY symbol, event_time ORDER BY processed_at DESC, id DESC) = 1
