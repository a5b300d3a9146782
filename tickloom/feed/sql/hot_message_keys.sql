SELECT
    msg_partition,
    hex(msg_key) AS key_hex,
    count(*) AS approx_rows,
    (sum(count(*)) OVER (PARTITION BY msg_partition))::BIGINT AS partition_rows
FROM tick_messages
WHERE msg_key IS NOT NULL
GROUP BY msg_partition, msg_key
QUALIFY approx_rows * 20 >= partition_rows
