-- The days whose volatility is forecast.
-- uses: minute_returns
SELECT symbol, trade_day, sqrt(avg(log_return * log_return)) AS actual_volatility
FROM minute_returns
GROUP BY symbol, trade_day
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_day) > 5
    AND trade_day >= DATE '2026-02-09'
