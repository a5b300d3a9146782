-- uses: numbered_bars
WITH RECURSIVE smoothed (symbol, event_time, bar_no, gain, loss) AS (
    SELECT symbol, max(event_time), max(bar_no), avg(greatest(step, 0)), avg(greatest(-step, 0))
    FROM numbered_bars
    WHERE bar_no BETWEEN 2 AND 15
    GROUP BY symbol
    HAVING count(*) = 14
    UNION ALL
    SELECT
        bar.symbol,
        bar.event_time,
        bar.bar_no,
        (13 * gain + greatest(step, 0)) / 14,
        (13 * loss + greatest(-step, 0)) / 14
    FROM smoothed
    JOIN numbered_bars AS bar ON bar.symbol = smoothed.symbol AND bar.bar_no = smoothed.bar_no + 1
)
SELECT symbol, event_time, 100 * gain / nullif(gain + loss, 0) AS rsi
FROM smoothed
