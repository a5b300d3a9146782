-- uses: decode_ticks
SELECT
    time_bucket(INTERVAL 5 MINUTE, broker_ts) AS window_start,
    count(*) AS messages,
    count(*) - count(event_time) AS unusable,
    count(event_time) FILTER (symbol IS NULL) AS null_symbols,
    count(event_time) FILTER (NOT (price > 0 AND price <= 100000)) AS bad_prices,
    count(event_time) FILTER (volume < 0) AS negative_volumes,
    if(unusable + null_symbols + bad_prices + negative_volumes = 0, 'PASS', 'FAIL') AS status
FROM decode_ticks
GROUP BY window_start
