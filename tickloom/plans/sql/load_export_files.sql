WITH files AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON -> '$[*]' END AS records FROM export_files
),
records AS (
    SELECT object_key, written_at, unnest(records) AS record
    FROM files
    WHERE len([item FOR item IN records IF json_type(item) IS DISTINCT FROM 'OBJECT']) = 0
)
SELECT
    record ->> 'symbol' AS symbol,
    try_cast((record -> 'price')::VARCHAR AS DOUBLE) AS price,
    try_cast((record -> 'previous_close')::VARCHAR AS DOUBLE) AS previous_close,
    try_cast((record -> 'change_pct')::VARCHAR AS DOUBLE) AS change_pct,
    CASE WHEN json_type(record, 'volume') LIKE '%BIGINT'
        THEN try_cast(record ->> 'volume' AS BIGINT) END AS volume,
    CASE WHEN json_type(record, 'market_cap') LIKE '%BIGINT'
        THEN try_cast(record ->> 'market_cap' AS BIGINT) END AS market_cap,
    try_cast(record ->> 'event_time' AS TIMESTAMPTZ) AS event_time,
    record ->> 'source' AS source,
    count(*) AS copies,
    first(object_key ORDER BY written_at, object_key) AS first_file
FROM records
GROUP BY ALL
