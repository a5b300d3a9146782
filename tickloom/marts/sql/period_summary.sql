-- uses: final_bars
WITH periods AS (
    SELECT
        symbol,
        period_type,
        date_trunc(period_type, trade_day)::DATE AS period_start,
        first(price ORDER BY event_time) AS open_price,
        max(price) AS high_price,
        min(price) AS low_price,
        last(price ORDER BY event_time) AS close_price,
        count(DISTINCT trade_day) AS trading_days
    FROM (SELECT *, unnest(['week', 'month']) AS period_type FROM final_bars)
    GROUP BY ALL
)
SELECT this.*, this.close_price / earlier.close_price AS growth
FROM periods AS this
LEFT JOIN periods AS earlier
    ON earlier.symbol = this.symbol
    AND earlier.period_type = this.period_type
    AND earlier.period_start = date_trunc(this.period_type, this.period_start - 1)
