SELECT
    row_number() OVER (ORDER BY list_position) AS ordinal,
    symbol,
    '2026-02-14T00:00:00' AS updated
FROM symbol_list
