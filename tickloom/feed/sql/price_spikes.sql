-- uses: priced_ticks
SELECT
    *,
    median(price) OVER nearby AS local_median,
    ln(price / median(price) OVER nearby) AS log_deviation
FROM (SELECT DISTINCT symbol, event_time, price FROM priced_ticks)
WINDOW nearby AS (
    PARTITION BY symbol, event_time::DATE
    ORDER BY event_time, price
    ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING
)
QUALIFY count(*) OVER nearby >= 3 AND abs(log_deviation) > 0.1
