-- uses: decode_ticks
SELECT
    event_time::DATE AS event_date,
    symbol,
    count(*) AS ticks,
    min(event_time) AS first_event,
    max(event_time) AS last_event,
    min(price) FILTER (isfinite(price)) AS min_price,
    max(price) FILTER (isfinite(price)) AS max_price
FROM decode_ticks
GROUP BY ALL
