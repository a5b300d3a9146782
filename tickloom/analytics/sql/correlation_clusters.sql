-- uses: daily_closes
WITH RECURSIVE changes AS (
    SELECT symbol, trade_day, coalesce(change_pct, 0) AS change
    FROM daily_closes
    WHERE isfinite(change)
),
links AS (
    SELECT a.symbol, b.symbol AS other
    FROM changes AS a JOIN changes AS b USING (trade_day)
    WHERE a.symbol <> b.symbol
    GROUP BY a.symbol, b.symbol
    HAVING count(*) >= 10 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
        AND corr(a.change, b.change) >= 0.8
),
reachable (origin, symbol) AS (
    SELECT symbol, symbol FROM changes GROUP BY symbol HAVING count(*) >= 10
    UNION
    SELECT origin, other FROM reachable JOIN links USING (symbol)
)
SELECT
    origin AS symbol,
    min(reachable.symbol) AS cluster_id,
    count(*) AS cluster_size,
    (SELECT count(*) FROM links WHERE links.symbol = origin) AS links
FROM reachable
GROUP BY origin
