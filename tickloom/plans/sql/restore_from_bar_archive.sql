-- uses: archived_bars
SELECT
    symbol,
    event_time,
    nullif(price, 0) AS price,
    nullif(previous_close, 0) AS previous_close,
    nullif(change_pct, 0) AS change_pct,
    try_cast(trunc(nullif(volume, 0)) AS BIGINT) AS volume,
    try_cast(trunc(nullif(market_cap, 0)) AS BIGINT) AS market_cap,
    'spark_stream' AS source,
    count(*) OVER (PARTITION BY symbol, event_time) AS archived_lines
FROM archived_bars
QUALIFY row_number() OVER (
    PARTITION BY symbol, event_time ORDER BY written_at DESC, object_key DESC, line_no DESC
) = 1
