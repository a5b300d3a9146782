-- uses: message_objects
WITH fields AS (
    SELECT
        msg_partition,
        msg_offset,
        broker_ts,
        payload ->> 'symbol' AS symbol,
        try_cast((payload -> 'price')::VARCHAR AS DOUBLE) AS price,
        try_cast((payload -> 'previous_close')::VARCHAR AS DOUBLE) AS previous_close,
        try_cast((payload -> 'change_pct')::VARCHAR AS DOUBLE) AS change_pct,
        CASE WHEN json_type(payload, 'volume') LIKE '%BIGINT'
            THEN try_cast(payload ->> 'volume' AS BIGINT) END AS volume,
        CASE WHEN json_type(payload, 'market_cap') LIKE '%BIGINT'
            THEN try_cast(payload ->> 'market_cap' AS BIGINT) END AS market_cap,
        payload ->> 'timestamp' AS "timestamp",
        payload ->> 'source' AS source
    FROM message_objects
)
SELECT
    *,
    CASE
        WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?')
            THEN try_cast("timestamp" AS TIMESTAMP) AT TIME ZONE 'UTC'
        WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-]\d\d(:?\d\d)?)')
            THEN try_cast("timestamp" AS TIMESTAMPTZ)
    END AS event_time
FROM fields
