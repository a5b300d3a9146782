-- uses: numbered_bars
WITH RECURSIVE smoothed (symbol, event_time, bar_no, ema_fast, ema_slow, signal_line) AS (
    SELECT symbol, event_time, bar_no, price, price, 0::DOUBLE FROM numbered_bars WHERE bar_no = 1
    UNION ALL
    SELECT
        bar.symbol,
        bar.event_time,
        bar.bar_no,
        ema_fast + 2 / 13 * (price - ema_fast) AS fast,
        ema_slow + 2 / 27 * (price - ema_slow) AS slow,
        signal_line + 2 / 10 * (fast - slow - signal_line)
    FROM smoothed
    JOIN numbered_bars AS bar ON bar.symbol = smoothed.symbol AND bar.bar_no = smoothed.bar_no + 1
)
SELECT symbol, event_time, ema_fast, ema_slow, ema_fast - ema_slow AS macd_line, signal_line
FROM smoothed
