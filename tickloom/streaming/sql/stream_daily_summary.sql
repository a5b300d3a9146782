-- uses: final_bars
SELECT
    symbol,
    trade_day,
    avg(price) AS avg_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY event_time) AS last_price,
    sum(volume)::BIGINT AS total_volume,
    count(*) AS bar_count
FROM final_bars
GROUP BY ALL
