-- uses: final_bars
SELECT
    later.symbol,
    later.event_time,
    later.trade_day,
    ln(later.price / earlier.price) AS log_return,
    earlier.market_cap AS earlier_cap
FROM final_bars AS later
JOIN final_bars AS earlier
    ON later.symbol = earlier.symbol AND later.event_time = earlier.event_time + INTERVAL 60 SECOND
