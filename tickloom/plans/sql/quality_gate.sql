-- uses: table_stats
SELECT
    total_rows,
    concat_ws(
        '; ',
        'NULL symbols: ' || nullif(null_symbols, 0),
        'Bad prices: ' || nullif(bad_prices, 0),
        if(age > 7200, printf('Stale data: last record %.1fh ago', round(age / 360) / 10), NULL)
    ) AS errors,
    if(errors = '', 'PASS', 'FAIL') AS status
FROM (
    SELECT
        *,
        (epoch_us(TIMESTAMP '2026-02-14 03:00:00') - epoch_us(last_processed)) // 1000000 AS age
    FROM table_stats
)
