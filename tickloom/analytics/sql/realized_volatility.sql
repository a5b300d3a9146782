-- uses: minute_returns
SELECT
    symbol,
    trade_day,
    count(*) AS return_count,
    sqrt(sum(log_return * log_return)) AS realized_volatility,
    max(abs(log_return)) AS largest_move
FROM minute_returns
GROUP BY ALL
