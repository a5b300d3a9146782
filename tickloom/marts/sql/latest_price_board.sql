-- uses: staged_metrics, listed_sectors
SELECT
    symbol,
    coalesce(sector, 'unknown') AS sector,
    price,
    change_pct,
    volume,
    market_cap,
    event_time,
    direction
FROM staged_metrics LEFT JOIN listed_sectors USING (symbol)
WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY event_time DESC, processed_at DESC, id DESC
) = 1
