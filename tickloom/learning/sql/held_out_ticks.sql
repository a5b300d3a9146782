-- The ticks that the fallback classifier scores.
-- uses: priced_ticks
SELECT DISTINCT
    msg_partition,
    msg_offset,
    CASE source WHEN 'simulated' THEN true WHEN 'live' THEN false END AS is_fallback
FROM priced_ticks
WHERE broker_ts >= TIMESTAMPTZ '2026-02-09 00:00:00Z'
