-- uses: final_bars
WITH grid AS (
    SELECT
        symbol,
        unnest(generate_series(
            date_trunc('minute', min(event_time)), max(event_time), INTERVAL 1 MINUTE
        )) AS minute_start
    FROM final_bars
    GROUP BY symbol, trade_day
)
SELECT grid.*, price, date_diff('minute', event_time, minute_start) AS filled_minutes
FROM grid
ASOF JOIN final_bars AS bar
    ON grid.symbol = bar.symbol AND minute_start + INTERVAL 1 MINUTE > event_time
