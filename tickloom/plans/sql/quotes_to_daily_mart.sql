-- uses: normalized_quotes
WITH minutes AS (
    SELECT
        symbol,
        date_trunc('minute', observed_at) AS minute,
        nullif(round((sum(cents) * 10 // count(*)) / 10), 0)::HUGEINT AS cents,
        nullif(round((sum(change_units) * 10 // count(*)) / 10), 0)::HUGEINT AS change_units,
        nullif(round((sum(volume) * 10 // count(*)) / 10), 0)::HUGEINT AS volume
    FROM normalized_quotes
    GROUP BY symbol, minute
)
SELECT
    symbol,
    date_trunc('day', minute) AS trade_date,
    round((sum(cents) * 10 // count(*)) / 10) / 100 AS avg_price,
    max(cents) / 100 AS high_price,
    min(cents) / 100 AS low_price,
    round((sum(change_units) * 10 // count(change_units)) / 10) / 10000 AS avg_change_pct,
    sum(volume)::BIGINT AS total_volume,
    count(*) AS event_count
FROM minutes
WHERE cents IS NOT NULL
GROUP BY ALL
