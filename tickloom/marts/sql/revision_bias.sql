WITH used AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY symbol, event_time ORDER BY processed_at DESC, id DESC) = 1
            AS newest
    FROM stock_metrics
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND isfinite(price)
)
SELECT
    symbol,
    event_time::DATE AS trade_day,
    count(*) AS revisions,
    count(*) FILTER (newest) AS bars,
    avg(price) AS avg_price_all,
    avg(price) FILTER (newest) AS avg_price_newest,
    sum(volume)::BIGINT AS volume_all,
    (sum(volume) FILTER (newest))::BIGINT AS volume_newest,
    volume_all / nullif(volume_newest, 0) AS volume_inflation
FROM used
GROUP BY symbol, trade_day
