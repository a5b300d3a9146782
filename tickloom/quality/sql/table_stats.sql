SELECT
    count(*) AS total_rows,
    count(*) - count(symbol) AS null_symbols,
    count(*) FILTER (NOT (price > 0 AND price <= 100000)) AS bad_prices,
    count(*) FILTER (volume < 0) AS negative_volumes,
    count(DISTINCT symbol) FILTER (price IS NOT NULL) AS priced_symbols,
    max(processed_at) AS last_processed
FROM stock_metrics
