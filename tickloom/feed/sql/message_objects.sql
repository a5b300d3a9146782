-- Each message with its payload as JSON, or null unless that is one complete UTF-8 object.
SELECT
    * EXCLUDE (text),
    CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text::JSON END AS payload
FROM (SELECT *, try(decode(msg_value)) AS text FROM tick_messages)
