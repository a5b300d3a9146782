WITH alphabets AS (
    SELECT
        string_agg(chr(code::INT + 65248), '' ORDER BY code) AS full_width,
        string_agg(chr(code::INT), '' ORDER BY code) AS ascii
    FROM range(33, 127) AS visible (code)
),
spellings AS (
    SELECT
        symbol,
        upper(trim(translate(
            symbol, (SELECT full_width FROM alphabets), (SELECT ascii FROM alphabets)
        ), ' ')) AS spelling
    FROM (SELECT symbol FROM stock_metrics UNION SELECT symbol FROM symbol_list)
),
listed AS (
    SELECT spelling, min(symbol) AS listed_symbol
    FROM symbol_list JOIN spellings USING (symbol)
    GROUP BY spelling
)
SELECT
    symbol,
    listed_symbol,
    count(*) AS metric_rows,
    min(processed_at) AS first_seen,
    max(processed_at) AS last_seen
FROM stock_metrics JOIN spellings USING (symbol) LEFT JOIN listed USING (spelling)
WHERE symbol NOT IN (SELECT symbol FROM symbol_list)
GROUP BY ALL
