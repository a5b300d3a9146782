-- uses: priced_ticks
SELECT symbol, event_time, price, previous_close, change_pct, volume, market_cap, source
FROM priced_ticks
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY event_time DESC, msg_partition DESC, msg_offset DESC
) = 1
