-- uses: message_objects
WITH fields AS (
    SELECT broker_ts, payload, unnest(list_distinct(json_keys(payload))) AS field_name
    FROM message_objects
),
typed AS (
    SELECT
        *,
        lower(json_type(payload, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))) AS kind
    FROM fields
)
SELECT
    field_name,
    CASE
        WHEN kind = 'varchar' THEN 'string'
        WHEN kind IN ('double', 'bigint', 'ubigint') THEN 'number'
        ELSE kind
    END AS json_type,
    count(*) AS messages,
    min(broker_ts) AS first_seen,
    max(broker_ts) AS last_seen,
    CASE json_type
        WHEN 'string' THEN field_name IN ('symbol', 'timestamp', 'source')
        WHEN 'number'
            THEN field_name IN ('price', 'previous_close', 'change_pct', 'volume', 'market_cap')
        ELSE false
    END AS expected
FROM typed
GROUP BY field_name, json_type
