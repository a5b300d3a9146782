-- uses: decode_ticks
SELECT DISTINCT symbol, event_time, price, previous_close, change_pct, volume, market_cap, source
FROM decode_ticks
WHERE symbol IS NOT NULL AND event_time IS NOT NULL
