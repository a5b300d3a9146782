-- uses: staged_metrics
WITH exact AS (
    SELECT
        * REPLACE (
            try_cast(price::VARCHAR AS DECIMAL(30, 15)) AS price,
            try_cast(change_pct::VARCHAR AS DECIMAL(30, 15)) AS change_pct
        )
    FROM staged_metrics
)
SELECT
    symbol,
    event_time::DATE::TIMESTAMPTZ AS trade_date,
    round((trunc(sum(price) * 1000)::HUGEINT // count(price)) / 10) / 100 AS avg_price,
    round(max(price), 2)::DOUBLE AS high_price,
    round(min(price), 2)::DOUBLE AS low_price,
    round((trunc(sum(change_pct) * 100000)::HUGEINT // count(change_pct)) / 10) / 10000
        AS avg_change_pct,
    sum(volume)::BIGINT AS total_volume,
    count(*) AS event_count,
    max(processed_at) AS last_updated
FROM exact
GROUP BY ALL
