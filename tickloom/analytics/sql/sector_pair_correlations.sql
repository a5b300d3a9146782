-- uses: minute_returns, listed_sectors
WITH listed AS (SELECT * FROM minute_returns JOIN listed_sectors USING (symbol))
SELECT
    sector,
    a.symbol AS symbol_a,
    b.symbol AS symbol_b,
    count(*) AS shared_returns,
    CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
        THEN corr(a.log_return, b.log_return) END AS correlation
FROM listed AS a JOIN listed AS b USING (sector, event_time)
WHERE a.symbol < b.symbol
GROUP BY ALL
HAVING shared_returns >= 20
