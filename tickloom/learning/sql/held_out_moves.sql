-- The examples that the next-move classifier scores.
-- uses: minute_returns
SELECT symbol, event_time - INTERVAL 60 SECOND AS event_time, log_return > 0 AS went_up
FROM minute_returns AS later
WHERE later.event_time >= TIMESTAMPTZ '2026-02-09 00:01:00Z'
