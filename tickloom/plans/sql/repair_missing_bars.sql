-- uses: scaled_ticks, latest_revisions
WITH means AS (
    SELECT
        symbol,
        window_start,
        round((sum(price_units) // count(price_units) // 1000000000) / 10) / 100 AS price,
        round((sum(close_units) // count(close_units) // 1000000000) / 10) / 100 AS previous_close,
        round((sum(change_units) // count(change_units) // 10000000) / 10) / 10000 AS change_pct,
        round((sum(volume) * 10 // count(volume)) / 10)::BIGINT AS volume,
        round((sum(market_cap) * 10 // count(market_cap)) / 10)::BIGINT AS market_cap
    FROM scaled_ticks
    WHERE symbol IS NOT NULL AND price > 0 AND price <= 100000
    GROUP BY symbol, window_start
)
SELECT
    means.symbol,
    window_start AS event_time,
    nullif(means.price, 0) AS price,
    nullif(means.previous_close, 0) AS previous_close,
    nullif(means.change_pct, 0) AS change_pct,
    nullif(means.volume, 0) AS volume,
    nullif(means.market_cap, 0) AS market_cap,
    if(id IS NULL, 'missing', 'bad_price') AS repair_reason,
    id AS superseded_id
FROM means
LEFT JOIN latest_revisions AS newest ON newest.symbol = means.symbol AND event_time = window_start
WHERE (newest.price > 0 AND newest.price <= 100000) IS NOT TRUE
    AND (
        id IS NULL
        OR nullif(means.price, 0) IS DISTINCT FROM newest.price
        OR nullif(means.previous_close, 0) IS DISTINCT FROM newest.previous_close
        OR nullif(means.change_pct, 0) IS DISTINCT FROM newest.change_pct
        OR nullif(means.volume, 0) IS DISTINCT FROM newest.volume
        OR nullif(means.market_cap, 0) IS DISTINCT FROM newest.market_cap
    )
