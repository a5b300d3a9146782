-- uses: minute_returns
WITH pairs AS (
    SELECT
        symbol,
        log_return AS own,
        avg(log_return) OVER (
            PARTITION BY event_time
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ) AS market
    FROM minute_returns
    WHERE abs(log_return) <= 0.1
)
SELECT
    symbol,
    count(*) AS observations,
    if(min(market) < max(market), regr_slope(own, market), NULL) AS beta,
    if(min(market) < max(market), regr_intercept(own, market), NULL) AS alpha,
    if(min(market) < max(market) AND min(own) < max(own), corr(own, market) ** 2, NULL) AS r_squared
FROM pairs
WHERE market IS NOT NULL
GROUP BY symbol
HAVING observations >= 20
