WITH held AS (
    SELECT
        symbol,
        observed_at,
        avg(DISTINCT last_price) AS price,
        epoch_us(least(
            lead(observed_at) OVER (PARTITION BY symbol ORDER BY observed_at),
            observed_at + INTERVAL 60 SECOND,
            date_trunc('day', observed_at) + INTERVAL 1 DAY
        )) - epoch_us(observed_at) AS micros
    FROM vendor_quotes
    WHERE last_price > 0 AND last_price <= 100000
    GROUP BY symbol, observed_at
)
SELECT
    symbol,
    observed_at::DATE AS trade_day,
    count(*) AS observations,
    sum(micros) / 1e6 AS covered_seconds,
    sum(price * micros) / sum(micros) AS twap
FROM held
GROUP BY ALL
