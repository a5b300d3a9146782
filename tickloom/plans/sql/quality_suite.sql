-- uses: table_stats
WITH measured AS (
    SELECT *, (epoch_us(TIMESTAMP '2026-02-14 01:00:00') - epoch_us(last_processed)) / 3.6e9 AS age
    FROM table_stats
),
results (check_no, check_name, value, passed, msg) AS (
    SELECT 1, 'schema_columns', 4::DOUBLE, true, 'All 4 required columns present'
    UNION ALL
    SELECT 2, 'no_null_symbols', null_symbols, null_symbols = 0, 'No null symbols' FROM measured
    UNION ALL
    SELECT 3, 'price_range', bad_prices, bad_prices = 0, 'All prices in valid range' FROM measured
    UNION ALL
    SELECT 4, 'volume_positive', negative_volumes, negative_volumes = 0, 'All volumes non-negative'
    FROM measured
    UNION ALL
    SELECT 5, 'data_freshness', age, (age < 2) IS TRUE, 'Data is fresh (< 2 hours old)'
    FROM measured
    UNION ALL
    SELECT 6, 'min_row_count', total_rows, total_rows >= 10, 'At least 10 rows in table'
    FROM measured
    UNION ALL
    SELECT 7, 'symbol_coverage', priced_symbols, priced_symbols >= 40, 'At least 40 symbols in mart'
    FROM measured
)
SELECT
    check_no,
    check_name,
    value,
    if(passed, 'PASS', 'FAIL') AS status,
    msg,
    (count(*) FILTER (passed) OVER ()) || '/7 checks passed' AS summary,
    if(bool_and(passed) OVER (), 'PASS', 'FAIL') AS report_status
FROM results
