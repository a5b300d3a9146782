-- uses: message_objects, decode_ticks
SELECT DISTINCT
    msg_partition,
    msg_offset,
    broker_ts,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN payload IS NULL THEN 'malformed'
        WHEN event_time IS NULL THEN 'no_event_time'
        WHEN symbol IS NULL THEN 'no_symbol'
        WHEN price IS NULL OR NOT (price > 0 AND price <= 100000) THEN 'bad_price'
        WHEN msg_key IS DISTINCT FROM encode(symbol) THEN 'key_mismatch'
    END AS reason,
    octet_length(msg_value) AS value_bytes
FROM (SELECT DISTINCT * FROM message_objects)
JOIN decode_ticks USING (msg_partition, msg_offset, broker_ts)
WHERE reason IS NOT NULL
