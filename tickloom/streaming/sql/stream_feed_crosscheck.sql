-- uses: priced_ticks
WITH polled (symbol, window_start, quotes, quote_price) AS (
    SELECT symbol, date_trunc('minute', observed_at), count(*), avg(last_price)
    FROM vendor_quotes
    WHERE last_price > 0 AND last_price <= 100000 AND NOT isnan(last_price)
    GROUP BY ALL
),
published (symbol, window_start, ticks, tick_price) AS (
    SELECT symbol, date_trunc('minute', event_time), count(*), avg(price)
    FROM priced_ticks
    GROUP BY ALL
)
SELECT
    symbol,
    window_start,
    quotes,
    ticks,
    quote_price,
    tick_price,
    abs(ln(tick_price / quote_price)) > 0.01 AS diverges
FROM polled JOIN published USING (symbol, window_start)
