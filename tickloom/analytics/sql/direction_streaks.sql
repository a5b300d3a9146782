-- uses: daily_closes
WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY symbol ORDER BY trade_day DESC)
        - row_number() OVER (PARTITION BY symbol, direction ORDER BY trade_day DESC) AS island
    FROM daily_closes
)
SELECT
    symbol,
    direction,
    min(trade_day) AS first_day,
    max(trade_day) AS last_day,
    count(*) AS streak_days,
    island = 0 AS is_current
FROM islands
GROUP BY symbol, direction, island
