-- uses: priced_ticks
SELECT
    symbol,
    event_time::DATE AS trade_day,
    count(*) AS ticks,
    count(*) FILTER (source = 'simulated') AS fallback_ticks,
    count(DISTINCT date_trunc('minute', event_time)) AS bars,
    count(DISTINCT date_trunc('minute', event_time)) FILTER (source = 'simulated') AS tainted_bars,
    avg(price) AS avg_price_all,
    avg(price) FILTER (source IS DISTINCT FROM 'simulated') AS avg_price_genuine
FROM priced_ticks
GROUP BY ALL
HAVING fallback_ticks > 0
