WITH serving AS (
    SELECT DISTINCT
        symbol,
        processed_at,
        max({'minute': event_time, 'stored': processed_at, 'id': id, 'price': price})
            OVER (PARTITION BY symbol ORDER BY processed_at) AS served
    FROM stock_metrics
    WHERE event_time IS NOT NULL AND price > 0 AND price <= 100000
)
SELECT
    quote.symbol,
    observed_at,
    last_price,
    served.id AS served_id,
    served.price AS served_price,
    served.minute AS served_minute,
    (epoch_us(observed_at) - epoch_us(served.stored)) / 1e6 AS age_seconds
FROM vendor_quotes AS quote
ASOF LEFT JOIN serving ON quote.symbol = serving.symbol AND observed_at >= processed_at
WHERE isfinite(last_price)
