-- The timed ticks, with finite doubles as exact integers in units of 1e-12. A mean is the integer
-- quotient cut after one spare digit, which round() then takes away from zero.
-- uses: decode_ticks
SELECT
    *,
    date_trunc('minute', event_time) AS window_start,
    (try_cast(price::VARCHAR AS DECIMAL(25, 12)) * 1000000000000)::HUGEINT AS price_units,
    (try_cast(previous_close::VARCHAR AS DECIMAL(25, 12)) * 1000000000000)::HUGEINT AS close_units,
    (try_cast(change_pct::VARCHAR AS DECIMAL(25, 12)) * 1000000000000)::HUGEINT AS change_units
FROM decode_ticks
WHERE event_time IS NOT NULL
