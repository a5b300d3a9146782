-- uses: backfill_minute_bars
SELECT
    symbol,
    window_start AS event_time,
    nullif(avg_price, 0) AS price,
    nullif(avg_prev_close, 0) AS previous_close,
    nullif(avg_change_pct, 0) AS change_pct,
    nullif(total_volume, 0)::BIGINT AS volume,
    nullif(avg_market_cap, 0)::BIGINT AS market_cap,
    'spark_stream' AS source,
    event_count
FROM backfill_minute_bars
