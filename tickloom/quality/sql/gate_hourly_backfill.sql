WITH seen AS (
    SELECT
        run_time,
        count(id) AS total_rows,
        count(id) FILTER (symbol IS NULL) AS null_symbols,
        count(id) FILTER (NOT (price > 0 AND price <= 100000)) AS bad_prices,
        max(processed_at) AS last_processed,
        coalesce(run_time >= last_processed + INTERVAL 7201 SECOND, false) AS stale
    FROM generate_series(
        TIMESTAMPTZ '2026-01-19 00:00:00Z', TIMESTAMPTZ '2026-02-14 03:00:00Z', INTERVAL 1 HOUR
    ) AS runs (run_time)
    LEFT JOIN stock_metrics ON processed_at <= run_time
    GROUP BY run_time
)
SELECT *, if(stale OR null_symbols > 0 OR bad_prices > 0, 'FAIL', 'PASS') AS status
FROM seen
