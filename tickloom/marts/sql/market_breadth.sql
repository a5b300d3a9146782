-- uses: final_bars
SELECT
    event_time,
    count(*) FILTER (direction = 'up') AS up_count,
    count(*) FILTER (direction = 'down') AS down_count,
    count(*) FILTER (direction = 'flat') AS flat_count,
    (sum(up_count - down_count) OVER (ORDER BY event_time))::BIGINT AS advance_decline_line
FROM final_bars
GROUP BY event_time
