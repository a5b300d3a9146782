-- uses: dead_letter_messages, message_objects, decode_ticks
WITH mended AS (
    SELECT DISTINCT
        * EXCLUDE (msg_key, payload) REPLACE (
            coalesce(symbol, nullif(try(decode(msg_key)), '')) AS symbol,
            CASE
                WHEN price IS NOT NULL THEN price
                WHEN regexp_full_match(payload ->> 'price', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                    THEN try_cast(payload ->> 'price' AS DOUBLE)
            END AS price
        )
    FROM (SELECT DISTINCT * FROM message_objects)
    JOIN decode_ticks USING (msg_partition, msg_offset, broker_ts)
)
SELECT
    msg_partition,
    msg_offset,
    reason,
    if(symbol IS NULL, 'parked', 'republished') AS outcome,
    symbol AS msg_key,
    symbol,
    price,
    previous_close,
    change_pct,
    volume,
    market_cap,
    "timestamp",
    source
FROM dead_letter_messages
LEFT JOIN (
    FROM mended
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND price > 0 AND price <= 100000
) USING (msg_partition, msg_offset)
