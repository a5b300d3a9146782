-- uses: scaled_ticks
SELECT
    symbol,
    round((sum(price_units) // count(price_units) // 1000000000) / 10) / 100 AS avg_price,
    round((sum(close_units) // count(close_units) // 1000000000) / 10) / 100 AS avg_prev_close,
    round((sum(change_units) // count(change_units) // 10000000) / 10) / 10000 AS avg_change_pct,
    round((sum(volume) * 10 // count(volume)) / 10) AS total_volume,
    round((sum(market_cap) * 10 // count(market_cap)) / 10) AS avg_market_cap,
    window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    count(*) AS event_count
FROM scaled_ticks
GROUP BY symbol, window_start
