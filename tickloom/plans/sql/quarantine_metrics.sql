SELECT
    id,
    symbol,
    price,
    volume,
    event_time,
    processed_at,
    concat_ws(
        ',',
        if(symbol IS NULL, 'no_null_symbols', NULL),
        if(NOT (price > 0 AND price <= 100000), 'price_range', NULL),
        if(volume < 0, 'volume_positive', NULL)
    ) AS failed_checks
FROM stock_metrics
WHERE failed_checks <> ''
