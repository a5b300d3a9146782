-- uses: parsed_reports
WITH hours AS (
    SELECT DISTINCT site, date_trunc('hour', written_at) AS hour
    FROM parsed_reports
    WHERE json_type(report, 'errors') = 'ARRAY' AND (report ->> 'status') IN ('PASS', 'FAIL')
)
SELECT
    site,
    lag(hour) OVER (PARTITION BY site ORDER BY hour) + INTERVAL 1 HOUR AS first_skipped,
    hour - INTERVAL 1 HOUR AS last_skipped,
    date_diff('hour', first_skipped, hour) AS skipped_runs
FROM hours
QUALIFY skipped_runs > 0
