-- uses: decode_ticks
SELECT *
FROM decode_ticks
WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND price > 0 AND price <= 100000
