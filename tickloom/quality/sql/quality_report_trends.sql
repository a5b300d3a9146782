-- uses: parsed_reports
WITH suite_checks AS (
    SELECT *, unnest(report -> '$.checks[*]') AS entry FROM parsed_reports
),
gate_checks AS (
    SELECT
        *,
        unnest(['no_null_symbols', 'price_range', 'data_freshness']) AS check_name,
        unnest(['NULL symbols', 'Bad prices', 'Stale data']) AS opening
    FROM parsed_reports
    WHERE json_type(report, 'errors') = 'ARRAY'
        AND json_type(report, 'checks') IS DISTINCT FROM 'ARRAY'
),
results AS (
    SELECT
        site,
        written_at,
        'suite' AS report_kind,
        entry ->> 'check' AS check_name,
        (entry ->> 'status') IS DISTINCT FROM 'PASS' AS failed
    FROM suite_checks
    UNION ALL
    SELECT
        site,
        written_at,
        'gate',
        check_name,
        len([e FOR e IN (report ->> '$.errors[*]') IF starts_with(e, opening)]) > 0
    FROM gate_checks
)
SELECT
    written_at::DATE AS report_day,
    report_kind,
    check_name,
    count(*) AS runs,
    count(*) FILTER (failed) AS failures,
    count(DISTINCT site) FILTER (failed) AS failing_sites
FROM results
WHERE check_name IS NOT NULL
GROUP BY ALL
