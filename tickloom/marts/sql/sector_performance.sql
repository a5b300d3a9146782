-- uses: daily_closes, listed_sectors
WITH used AS (
    SELECT
        trade_day,
        symbol,
        coalesce(sector, 'unknown') AS sector,
        market_cap,
        coalesce(change_pct, 0) AS change
    FROM daily_closes LEFT JOIN listed_sectors USING (symbol)
    WHERE market_cap > 0 AND isfinite(change)
)
SELECT
    trade_day,
    sector,
    count(*) AS symbols,
    sum(market_cap)::DOUBLE AS total_market_cap,
    sum(change * market_cap) / sum(market_cap) AS weighted_change_pct,
    first(symbol ORDER BY change DESC, symbol) AS leader
FROM used
GROUP BY trade_day, ROLLUP (sector)
