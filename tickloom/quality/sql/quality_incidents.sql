-- An incident is the failures that have the same number of passes before them.
-- uses: parsed_reports
WITH gates AS (
    SELECT *, (report ->> 'status') = 'FAIL' AS failed
    FROM parsed_reports
    WHERE json_type(report, 'errors') = 'ARRAY' AND (report ->> 'status') IN ('PASS', 'FAIL')
),
counted AS (
    SELECT
        *,
        count(*) FILTER (NOT failed) OVER (
            PARTITION BY site ORDER BY written_at, object_key
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS passes_before
    FROM gates
)
SELECT
    site,
    first(object_key ORDER BY written_at, object_key) AS first_report,
    min(written_at) AS started_at,
    count(*) FILTER (failed) AS failed_reports,
    max(written_at) FILTER (NOT failed) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(started_at)) // 1000000 AS recovery_seconds
FROM counted
GROUP BY site, passes_before
HAVING failed_reports > 0
