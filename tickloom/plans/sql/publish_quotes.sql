-- uses: normalized_quotes
SELECT
    symbol AS msg_key,
    symbol,
    cents / 100 AS price,
    close_cents / 100 AS previous_close,
    change_units / 10000 AS change_pct,
    volume,
    market_cap,
    replace(strftime(observed_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS "timestamp",
    'live' AS source
FROM normalized_quotes
