-- uses: numbered_bars
WITH sided AS (
    SELECT
        *,
        sign(
            4 * sum(price::VARCHAR::DECIMAL(25, 18)) OVER (history ROWS 4 PRECEDING)
            - sum(price::VARCHAR::DECIMAL(25, 18)) OVER (history ROWS 19 PRECEDING)
        ) AS side
    FROM numbered_bars
    WINDOW history AS (PARTITION BY symbol ORDER BY event_time)
    QUALIFY bar_no >= 20 AND side <> 0
),
crossings AS (
    SELECT * FROM sided QUALIFY side <> lag(side) OVER (PARTITION BY symbol ORDER BY event_time)
)
SELECT
    symbol,
    event_time,
    if(side > 0, 'up', 'down') AS crossing,
    price,
    lead(event_time) OVER (PARTITION BY symbol ORDER BY event_time) AS next_time,
    lead(price) OVER (PARTITION BY symbol ORDER BY event_time) / price AS growth
FROM crossings
