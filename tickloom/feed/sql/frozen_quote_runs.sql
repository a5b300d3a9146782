WITH islands AS (
    SELECT
        *,
        observed_at::DATE AS day,
        row_number() OVER (PARTITION BY symbol, day ORDER BY observed_at, last_price)
        - row_number() OVER (PARTITION BY symbol, day, last_price ORDER BY observed_at) AS island
    FROM (SELECT DISTINCT symbol, observed_at, last_price FROM vendor_quotes)
    WHERE isfinite(last_price)
)
SELECT
    symbol,
    min(observed_at) AS run_start,
    max(observed_at) AS run_end,
    last_price,
    count(*) AS quotes
FROM islands
GROUP BY symbol, day, last_price, island
HAVING quotes >= 3 AND run_end >= run_start + INTERVAL 120 SECOND
