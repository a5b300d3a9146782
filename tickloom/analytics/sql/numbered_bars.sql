-- uses: final_bars
SELECT
    symbol,
    event_time,
    price,
    row_number() OVER history AS bar_no,
    price - lag(price) OVER history AS step
FROM final_bars
WINDOW history AS (PARTITION BY symbol ORDER BY event_time)
