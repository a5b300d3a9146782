-- uses: daily_closes
WITH breaks AS (
    SELECT
        symbol,
        trade_day,
        price AS close_price,
        if(previous_close > 0 AND previous_close <= 100000, previous_close, NULL)
            / lag(price) OVER (PARTITION BY symbol ORDER BY trade_day) AS ratio,
        if(abs(ln(ratio)) > 0.25, ratio, NULL) AS break_ratio
    FROM daily_closes
)
SELECT
    * EXCLUDE (ratio),
    close_price * coalesce(product(break_ratio) OVER (
        PARTITION BY symbol ORDER BY trade_day ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ), 1) AS adjusted_close
FROM breaks
