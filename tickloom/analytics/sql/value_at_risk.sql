-- uses: minute_returns
WITH ranked AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY symbol) AS return_count,
        row_number() OVER (PARTITION BY symbol ORDER BY log_return) AS place
    FROM minute_returns
)
SELECT
    symbol,
    return_count,
    -max(log_return) AS value_at_risk,
    -avg(log_return) AS expected_shortfall
FROM ranked
WHERE return_count >= 20 AND place <= (return_count + 19) // 20
GROUP BY ALL
