-- uses: minute_returns
SELECT
    event_time,
    count(*) AS constituents,
    1000 * exp(sum(sum(log_return * earlier_cap) / sum(earlier_cap)) OVER (ORDER BY event_time))
        AS index_level
FROM minute_returns
WHERE earlier_cap > 0 AND abs(log_return) <= 0.1
GROUP BY event_time
