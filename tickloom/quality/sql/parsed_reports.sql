SELECT
    split_part(object_key, '/', 1) AS site,
    object_key,
    written_at,
    CASE WHEN json_valid(body) THEN body::JSON END AS report
FROM quality_reports
