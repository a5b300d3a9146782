-- uses: priced_ticks, listed_sectors
SELECT
    coalesce(sector, 'unknown') AS sector,
    date_trunc('minute', event_time) AS window_start,
    count(DISTINCT symbol) AS symbols,
    count(*) FILTER (change_pct > 0) AS up_ticks,
    count(*) FILTER (change_pct < 0) AS down_ticks,
    count(*) FILTER (coalesce(change_pct, 0) = 0) AS flat_ticks
FROM priced_ticks LEFT JOIN listed_sectors USING (symbol)
GROUP BY ALL
