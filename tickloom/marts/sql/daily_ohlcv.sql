-- uses: final_bars
SELECT
    symbol,
    date_trunc('day', event_time) AS trade_date,
    first(price ORDER BY event_time) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY event_time) AS close_price,
    round((floor(sum(price::VARCHAR::DECIMAL(25, 15)) * 1000)::HUGEINT // count(*)) / 10) / 100
        AS avg_price,
    sum(volume)::BIGINT AS total_volume,
    count(*) AS bar_count
FROM final_bars
GROUP BY ALL
