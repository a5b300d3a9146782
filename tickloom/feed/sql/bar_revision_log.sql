-- uses: scaled_ticks
SELECT DISTINCT
    symbol,
    window_start,
    trigger_time,
    dense_rank() OVER bar AS revision,
    round((sum(price_units) OVER bar // count(price_units) OVER bar // 1000000000) / 10) / 100
        AS avg_price,
    round((sum(change_units) OVER bar // count(change_units) OVER bar // 10000000) / 10) / 10000
        AS avg_change_pct,
    count(*) OVER bar AS event_count,
    trigger_time = max(trigger_time) OVER (PARTITION BY symbol, window_start) AS is_final
FROM (
    SELECT *, time_bucket(INTERVAL 10 SECOND, broker_ts) + INTERVAL 10 SECOND AS trigger_time
    FROM scaled_ticks
)
WINDOW bar AS (PARTITION BY symbol, window_start ORDER BY trigger_time)
