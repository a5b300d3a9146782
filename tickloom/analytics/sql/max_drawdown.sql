-- uses: final_bars
WITH peaked AS (
    SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY event_time) AS peak_price
    FROM final_bars
),
troughs AS (
    SELECT symbol, peak_price, event_time AS trough_time, price AS trough_price
    FROM peaked
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY price / peak_price, event_time) = 1
)
SELECT
    symbol,
    min(event_time) FILTER (price = peak_price) AS peak_time,
    peak_price,
    trough_time,
    trough_price,
    1 - trough_price / peak_price AS max_drawdown,
    min(event_time) FILTER (price >= peak_price AND event_time > trough_time) AS recovered_at
FROM troughs JOIN final_bars USING (symbol)
GROUP BY ALL
