-- uses: decode_ticks, backfill_minute_bars
SELECT *
FROM backfill_minute_bars
WHERE window_end <= (SELECT max(event_time) - INTERVAL 30 SECOND FROM decode_ticks)
